"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and pack documents for training.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from touchline.llm.columns import unique_column_name
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.line_quality import drop_low_quality
from touchline.llm.packing import pack_chunks
from touchline.llm.personal_data import redact_personal_data
from touchline.llm.queries import quality_model, read_table, build_token_chunks
from touchline.llm.simhash import drop_near_duplicates
from touchline.sources.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality classifier, including those with null or blank text."""
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID per group. Rows with a null ID are always kept."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and adjust `n_chars` by the change in length. No rows are dropped."""
    old_length_col = unique_column_name(docs, "old_length")
    redacted_df = redact_personal_data(docs.withColumn(old_length_col, length("text")))
    n_chars = col("n_chars") + zeroifnull(length("text") - col(old_length_col))
    return redacted_df.withColumn("n_chars", n_chars).drop(old_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a training sequence."""
    return pack_chunks(build_token_chunks(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
