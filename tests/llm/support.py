"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import read_input_rows

Document = tuple[int | None, str | None]

_SYLLABLES = "ba de ki lo mu na pe ri so tu the and ing er é ñ".split()

# Names that collide with the operators' output and temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score lines spans key group bucket lane lane_start place piece size rank fingerprint component_id node "
    "found label count host path rule verdict range digest cell a.b"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic text from random syllables, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(5, 14))
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= sentence_length
    return "".join(sentences).strip()


def make_edge_case_documents() -> list[Document]:
    """Return rows covering nulls, blanks, very long text, text without spaces, duplicates and unusual characters."""
    duplicate_text = prose(1, 60)
    return [
        (1000, None),
        (1001, ""),
        (1002, " \n\t\r\n "),
        (1003, prose(2, 60_000)),
        (1004, "x" * 70_000),
        (1005, duplicate_text),
        (1005, duplicate_text),
        (1006, duplicate_text),
        (None, duplicate_text),
        (None, None),
        (-7, "İstanbul ΣΟΦΙΑ straße 漢字かな 🙂🙂 a\u00a0b \u2003c\x00d\x0be\x1cf"),
        (2**62, "One"),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Document],
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Create a three-partition DataFrame from the rows, with extra columns to expose column name collisions."""
    schema = pa.schema({id_column: pa.int64(), text: pa.string()})
    table = pa.Table.from_pylist(
        [{id_column: row[0], text: row[1]} for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, filled with the sentinel value `mine`."""
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, label) rows."""
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def read_sample_documents(data_dir: str) -> list[Document]:
    """Read (doc_id, text) rows from a data directory without using Spark."""
    return [
        (row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")
    ]


def count_holdout_outcomes(
    predictions_df: DataFrame, data_dir: str, label_column: str
) -> Counter:
    """Return confusion matrix counts for the holdout set, keyed by (label, prediction)."""
    true_labels = {
        row["doc_id"]: row[label_column] for row in read_input_rows(data_dir, "labels")
    }
    holdout_rows = predictions_df.filter("held_out").collect()
    return Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in holdout_rows
        if row.doc_id in true_labels
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
