"""Build training sequences from raw documents: toxicity filtering, near-deduplication, PII pseudonymisation, packing.

Every stage takes the Spark session, the previous stage's output and the data directory. All but the last preserve
their input columns, regardless of name; the last only uses ``doc_id`` and ``text``. Texts are never truncated,
duplicate rows are retained until the second stage, and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from tillroll.llm import queries
from tillroll.llm.packing import pack_chunks
from tillroll.llm.pseudonyms import pseudonymise
from tillroll.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from tillroll.workspace import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold. Null texts are scored as empty strings."""
    docs = queries.prepare_parallel_scan(docs)
    return docs.filter(
        queries.train_toxicity_model(docs, sf_dir).score("text")
        < queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the lowest ``doc_id`` per group.

    Null and empty texts share a group. Rows with a null ``doc_id`` are retained.
    """
    texts = queries.prepare_parallel_scan(docs.select("doc_id", "text"))
    return deduplicate_by_group(
        docs,
        find_near_duplicate_groups(
            texts, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
        ),
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and adjust ``n_chars`` if present. No rows are dropped; null texts stay null."""
    nested_df = queries.prepare_parallel_scan(docs).select(
        struct("*").alias("row"), "text"
    )
    pseudonymised_df = pseudonymise(nested_df, queries.get_pseudonym_key(spark))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = coalesce(length("text") - length("row.text"), lit(0))
        row = row.withField("n_chars", col("row.n_chars") + length_delta)
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence and its token ``ids``."""
    chunks = queries.build_training_chunks(
        queries.prepare_parallel_scan(docs.select("doc_id", "text"))
    )
    packed = pack_chunks(chunks, docs.count(), queries.SEQUENCE_CAPACITY)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each output is written to Parquet and read back."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
