"""Queries that run each operator with production settings over a full table in a data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding, label) and
``pages`` (page_id, url, html). Vocabulary files are read from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from tillroll.llm import impact_search, token_counts, warc
from tillroll.llm.batches import CHUNK_BYTES
from tillroll.llm.byte_bpe import BytePairCodec
from tillroll.llm.embedding_dedup import find_near_duplicate_vectors
from tillroll.llm.packing import SequenceCapacity, tokenize_and_chunk, pack_chunks
from tillroll.llm.pseudonyms import pseudonymise
from tillroll.llm.simhash import find_near_duplicate_groups
from tillroll.llm.toxicity import ToxicityModel, fit_toxicity
from tillroll.llm.url_filter import apply_url_rules
from tillroll.operators.reshape import create_literal_df
from tillroll.sources.tables import table_path
from tillroll.workspace import materialize, generate_temp_path

MIN_COSINE = 0.93
QUERY_ID_STEP = 20
NEIGHBOURS = 20
VECTOR_SCALE = 64
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOXICITY_THRESHOLD = 0.3
SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048, pieces=128)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
PSEUDONYM_KEY_SETTING = "spark.tillroll.pseudonymSecret"
DEMO_KEY = "public key for trials"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def prepare_parallel_scan(df: DataFrame) -> DataFrame:
    """Prepare a scan for expensive per-row work: repartition it if it has few partitions, and cap Arrow batch size.

    By default Spark sends 64 MB batches to Python, and both sides hold several copies. The session's limit is set to
    ``CHUNK_BYTES``, the amount a task processes at a time, unless it is already configured.
    """
    spark = df.sparkSession
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, str(CHUNK_BYTES))
    )
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout whose labels are excluded from training. False for null ids."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using the labels in ``data_dir`` that are not held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out(col("doc_id"))))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key in ``spark.tillroll.pseudonymSecret``, falling back to the public demo key with a warning."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can turn these pseudonyms back.",
            stacklevel=2,
        )
    return key or DEMO_KEY


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents into chunks that fit in a sequence, adding the CRC-32 of ``ids`` as ``ids_crc32``."""
    chunks = tokenize_and_chunk(
        docs,
        _tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE),
        SEQUENCE_CAPACITY.tokens,
        by_word=True,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity of at least 0.93, and flag one to keep per cluster."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE, within="label"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours by inner product for every 20th embedding, quantised in steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id",
        impact_search.quantise_vector("embedding", VECTOR_SCALE).alias("vector"),
    )
    index = materialize(impact_search.build_index(vectors))
    return impact_search.search(
        index, vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = _read_documents(spark, data_dir)
    score = train_toxicity_model(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back each record's metadata."""
    output_dir = output or generate_temp_path(spark, "warc")
    records = warc.read_records(
        warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir),
        output_dir,
    )
    metadata_columns = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.select(col("source_id").alias("page_id"), *metadata_columns)


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per line, tokenising each document as a whole rather than line by line."""
    codec = BytePairCodec.from_file(_tokenizer_path(tokenizer_dir, RANK_FILE))
    return token_counts.count_tokens_by_section(
        _read_documents(spark, data_dir), codec, token_counts.LINE_BOUNDARY, rule="most"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens and return each chunk's sequence id and offset."""
    chunks = build_training_chunks(
        _read_documents(spark, data_dir), tokenizer_dir
    ).drop("ids")
    return pack_chunks(
        chunks,
        read_corpus_table(spark, data_dir, "documents").count(),
        SEQUENCE_CAPACITY,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded text."""
    codec = BytePairCodec.from_file(_tokenizer_path(tokenizer_dir, RANK_FILE))
    round_tripped = _read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymised, along with the replacements made."""
    docs = pseudonymise(_read_documents(spark, data_dir), get_pseudonym_key(spark))
    return docs.select(
        "doc_id", "text", size("replaced").alias("n_replaced"), "replaced"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_literal_df(spark, ("host", "path", "verdict"), URL_RULES)
    ).drop("url")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_parallel_scan(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
