"""End-to-end pipeline tests on sample data with injected test cases. Injected text and identifiers are synthetic."""

import numpy as np
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    read_sample_documents,
)
from tests.llm.test_packing import reference_token_ids
from tests.support import assert_rows, read_input_rows
from touchline.sources.storage import materialize
from touchline.sources.tables import table_path


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    clean_text = prose(20, 200)
    pii_text = f"{prose(21, 40)} Ask jo@example.org about it."
    injected_docs = {
        5000: clean_text,
        5001: prose(22, 100).upper().replace(" ", "!! "),
        5002: clean_text.replace("\n", " "),
        5003: f"{prose(23, 50)} {read_input_rows(sample_dir, 'benchmark')[0]['text']}",
        5004: pii_text,
    }
    docs = documents(
        spark,
        [
            *read_sample_documents(sample_dir),
            *make_edge_case_documents(),
            *injected_docs.items(),
        ],
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, sample_dir))
        assert output_df.dtypes == docs.dtypes
        docs, rows = output_df, output_df.select("doc_id", "text", "n_chars").collect()
        ids_by_stage.append(
            sorted(row.doc_id for row in rows if row.doc_id in injected_docs)
        )
    assert ids_by_stage == [
        [5000, 5002, 5003, 5004],
        [5000, 5003, 5004],
        [5000, 5004],
        [5000, 5004],
    ]

    texts = {row.doc_id: row.text for row in rows}
    assert texts[5000] == clean_text and texts[5004] == pii_text.replace(
        "jo@example.org", "<EMAIL>"
    )
    assert all(row.n_chars == len(row.text) for row in rows)

    first_chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
        .filter("start = 0")
        .collect()
    )
    assert len(first_chunks) == len(rows)
    (redacted_chunk,) = (chunk for chunk in first_chunks if chunk.doc_id == 5004)
    assert np.frombuffer(redacted_chunk.ids, "<u4").tolist() == [
        *reference_token_ids(texts[5004]),
        1,
    ]


def test_handles_empty_input_tables(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(table_path(small_dir, table)).limit(0).write.parquet(
            table_path(str(tmp_path), table)
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
