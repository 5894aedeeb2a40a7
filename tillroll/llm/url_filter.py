"""Rule-based URL filtering with a blocked Bloom filter and an exact hash join (Putze, Sanders and Singler, 2007).

A rule is a canonical URL without a scheme: a host and a path prefix. Each URL is expanded into the few join keys that
could match a rule. The Bloom filter prunes nearly all of them map-side, so only candidate matches are shuffled,
regardless of the size of the rule table. The join then removes the false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    lit,
    regexp_extract,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.batches import to_list_array, flatten
from tillroll.operators.joins import lookup
from tillroll.workspace import materialize

RULE_SCHEMA = "host string, path string, verdict string"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Each key sets one bit in each 32-bit word of one block. This uses 40 bits of its hash; the other 24 select the block.
_WORDS, _BITS_PER_CHOICE = 8, 5
_BLOCK_SHIFT = _WORDS * _BITS_PER_CHOICE
_BLOCK_BYTES = 4 * _WORDS


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic string set that allows false positives. A lookup reads one 32-byte block, so one cache line."""

    blocks: Broadcast

    @classmethod
    def build(
        cls, df: DataFrame, key_column: str, n_bytes: int
    ) -> "BlockedBloomFilter":
        """Aggregate the values of ``key_column`` into a filter of at most ``n_bytes`` and broadcast it."""
        n_blocks = min(max(1, n_bytes // _BLOCK_BYTES), 2 ** (64 - _BLOCK_SHIFT))
        key_hash = xxhash64(key_column)
        bits = [
            shiftright(key_hash, word * _BITS_PER_CHOICE).bitwiseAND(31).cast("int")
            for word in range(_WORDS)
        ]
        nonempty_blocks = (
            df.groupBy(
                (shiftrightunsigned(key_hash, _BLOCK_SHIFT) % n_blocks).alias("block")
            )
            .agg(
                array(
                    *(bit_or(call_function("shiftleft", lit(1), bit)) for bit in bits)
                ).alias("words")
            )
            .toArrow()
        )
        blocks = np.zeros((n_blocks, _WORDS), np.int32)
        blocks[nonempty_blocks["block"].to_numpy()] = flatten(nonempty_blocks["words"])[
            0
        ].reshape(-1, _WORDS)
        return cls(df.sparkSession.sparkContext.broadcast(blocks))

    def might_contain(self, keys: Column | str) -> Column:
        """Test an array of strings for membership and return an array of booleans. Only the hashes leave the JVM."""
        broadcast = self.blocks

        @arrow_udf("array<boolean>")
        def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                hashes, lengths = flatten(batch)
                blocks = broadcast.value[
                    (hashes.view(np.uint64) >> _BLOCK_SHIFT) % len(broadcast.value)
                ]
                is_candidate = np.ones(len(hashes), bool)
                for word in range(_WORDS):
                    is_candidate &= (
                        blocks[:, word] >> (hashes >> word * _BITS_PER_CHOICE & 31) & 1
                    ).astype(bool)
                yield to_list_array(is_candidate, lengths)

        return probe(transform(keys, lambda key: xxhash64(key)))


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host between the first ``://`` and any ``/``, ``?`` or ``#``, or an empty string."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path between the host and any ``?`` or ``#``, or an empty string if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = "allow",
    bits_per_rule: int = 16,
    max_filter_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path, or null) and ``verdict`` to every row.

    A row of ``rules`` (see ``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's.
    A rule's path must be empty, null or start with a slash. The longest rule takes precedence, then the longer host,
    then ``block`` over ``allow``. Rules without a host or a verdict are ignored. Unmatched URLs, including null or
    malformed ones, get ``default``. Duplicate rows are preserved. Existing columns with the same names as the four
    added ones are replaced, and all others are kept. URLs may have any length, and either table may be empty.

    The Bloom filter is capped at ``max_filter_bytes``. Hitting the cap only sends more false positives to the join.
    """
    normalized = materialize(_normalize_rules(rules))
    # Distinct lengths are safe to collect: n of them require at least n * (n - 1) / 2 characters of rules.
    n_rules, depths, lengths = normalized.agg(
        count("*"), collect_set("depth"), collect_set("path_length")
    ).first()
    bloom = BlockedBloomFilter.build(
        normalized,
        "rule",
        min(math.ceil(n_rules * bits_per_rule / 8), max_filter_bytes),
    )

    passthrough_columns = [
        name for name in pages.columns if name.lower() not in _ADDED_COLUMNS
    ]
    probed = (
        pages.select(
            struct(*passthrough_columns).alias("row"),
            extract_host(url_column).alias("host"),
            extract_path(url_column).alias("path"),
        )
        .withColumn(
            "keys", _keys(col("host"), col("path"), sorted(depths), sorted(lengths))
        )
        .withColumn("passed", bloom.might_contain("keys"))
        .select(
            "row",
            "host",
            "path",
            array_compact(zip_with("passed", "keys", when)).alias("hits"),
        )
    )
    # Resolve each distinct set of candidate keys once, so a hot host does not skew the join.
    precedence = struct(F.length("rule"), -col("path_length"), "rule", "verdict")
    best_matches = materialize(
        probed.select("hits")
        .distinct()
        .withColumn("rule", explode_outer("hits"))
        .join(normalized.hint("shuffle_hash"), "rule")
        .groupBy("hits")
        .agg(F.max(precedence).alias("best"))
        .select("hits", "best.rule", "best.verdict")
    )
    return (
        lookup(probed, best_matches, ["hits"])
        .fillna({"verdict": default})
        .select("row.*", *_ADDED_COLUMNS)
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per valid ``rule``, with its ``verdict``, ``depth`` (host label count) and ``path_length``."""
    path = coalesce("path", lit(""))
    return (
        rules.filter(
            (col("host") != "")
            & col("verdict").isNotNull()
            & ((path == "") | path.startswith("/"))
        )
        .groupBy(
            concat(_ascii_lower("host"), path).alias("rule"),
            size(split("host", r"\.")).alias("depth"),
            F.length(path).alias("path_length"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _keys(host: Column, path: Column, depths: list[int], lengths: list[int]) -> Column:
    """Build a join key for each host suffix and path prefix, limited to the depths and lengths used by the rules."""
    host_suffixes = transform(
        lit(depths).cast("array<int>"),
        lambda depth: call_function("substring_index", host, lit("."), -depth),
    )
    prefix_lengths = F.filter(
        lit(lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def append_path_prefixes(host_suffix: Column) -> Column:
        return transform(
            prefix_lengths,
            lambda length: concat(host_suffix, substring(path, 1, length)),
        )

    return F.flatten(transform(array_distinct(host_suffixes), append_path_prefixes))
