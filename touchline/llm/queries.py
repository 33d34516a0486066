"""Queries that run the corpus operators on a data directory with production settings and return compact reports."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
)

from touchline.llm.decontamination import find_contamination
from touchline.llm.embedding_duplicates import group_similar_vectors
from touchline.llm.identifiers import KINDS
from touchline.llm.line_quality import MIN_SCORE, QualityModel, score_quality
from touchline.llm.packing import tokenize_and_chunk, pack_chunks
from touchline.llm.personal_data import find_personal_data
from touchline.llm.repeated_passages import remove_repeated_passages
from touchline.llm.sharding import ShardTree, assign_shards
from touchline.llm.simhash import group_near_duplicates
from touchline.llm.texts import as_bytes
from touchline.llm.toxicity import ToxicityModel, score_toxicity
from touchline.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from touchline.sources.tables import table_path

MIN_TOXIC_SCORE = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

# Each rule is a (verdict, host, path) tuple.
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

# Eight shards fill two regions, so the ninth goes in a third region.
SHARDS = ShardTree.regular(regions=2, racks_per_region=2, shards_per_rack=2)
GROWN_SHARDS = SHARDS.grown(region=2, rack=4)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A third of the labels are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _assign_fold(3) == 1
    model = ToxicityModel.fit(
        docs, _read_training_labels(spark, data_dir, "toxic", is_holdout)
    )
    return _build_predictions(
        score_toxicity(docs, model, with_text=False), is_holdout, MIN_TOXIC_SCORE
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        spark.createDataFrame(URL_RULES, RULE_SCHEMA),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with per-kind counts and a digest of the rule-based spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected fraction of good text. A fifth of the labels are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return _build_predictions(
        score_quality(docs, quality_model(docs, data_dir)),
        _is_quality_holdout(),
        MIN_SCORE,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    packed = pack_chunks(
        build_token_chunks(read_table(spark, data_dir, "documents")).drop("ids")
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned to after adding one more shard."""
    size = octet_length(as_bytes("text")).cast("long") + 1
    checksum = crc32(as_bytes("text"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    grown_shard = GROWN_SHARDS.place(col("doc_id"))["shard"].alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        *docs.columns, lit("key").alias("law"), "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap benchmark items, and a digest of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group, and whether it is kept as the group's representative."""
    grouped = group_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return grouped.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, table))


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on `docs` using the labels in `data_dir`, excluding the holdout set."""
    return QualityModel.fit(
        docs,
        _read_training_labels(
            docs.sparkSession, data_dir, "quality", _is_quality_holdout()
        ),
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the chunks to pack, with their token ids and a checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(5) == 0


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", col(label_col).alias("label"))
    )


def _build_predictions(
    scores: DataFrame, is_holdout: Column, min_score: float
) -> DataFrame:
    predicted = (col("score") >= min_score).cast("int")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
