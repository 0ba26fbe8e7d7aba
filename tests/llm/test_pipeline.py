"""End-to-end tests for the corpus pipeline. All input documents are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.building import arrow_table
from tests.comparing import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.llm.test_packing import assert_valid_packing

CLEAN_DOCUMENTS = [(doc_id, generate_text(doc_id, 900)) for doc_id in range(100, 160)]
TOXIC_DOCUMENTS = [
    (doc_id, f"{generate_text(doc_id)} you blockhead {generate_text(-doc_id)}")
    for doc_id in range(200, 220)
]
OBFUSCATED_DOCUMENTS = [
    (300, f"{generate_text(300)} bl0ckh3ad"),
    (301, f"b l o c k h e a d {generate_text(301)}"),
]
EXACT_DUPLICATE = (400, CLEAN_DOCUMENTS[0][1].replace(" ", "", 5))
NEAR_DUPLICATE = (401, CLEAN_DOCUMENTS[1][1].title() + " Finis")


def write_data_folder(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels_table = arrow_table(StructType.fromDDL("doc_id long, toxic int"), labels)
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_failed_run_resumes(
    spark, tmp_path, monkeypatch
):
    rows = [
        *CLEAN_DOCUMENTS,
        *TOXIC_DOCUMENTS,
        *OBFUSCATED_DOCUMENTS,
        EXACT_DUPLICATE,
        NEAR_DUPLICATE,
        *EDGE_CASE_DOCUMENTS,
    ]
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN_DOCUMENTS + TOXIC_DOCUMENTS
    ]
    data_dir = write_data_folder(spark, tmp_path, rows, labels)
    output_dir = str(tmp_path / "output")

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.selectExpr("string(raise_error('executor lost'))")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(Exception, match="executor lost"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    completed_stages = [(name, failing_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    pieces = collect_sorted_rows(corpus_pipeline.run(spark, data_dir, output_dir))

    dropped_ids, input_df = [], spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, _ in stages[:-1]:
        output_df = spark.read.parquet(f"{output_dir}/{name}")
        assert output_df.schema == input_df.schema
        dropped_ids.append(
            [
                row[0]
                for row in collect_sorted_rows(
                    input_df[["doc_id"]].exceptAll(output_df[["doc_id"]])
                )
            ]
        )
        input_df = output_df
    assert dropped_ids == [[*range(200, 220), 300, 301], [None, -3, 7, 9, 400], [401]]
    assert_valid_packing(pieces, collect_sorted_rows(input_df, "doc_id", "text"), 2_048)


def test_empty_input_produces_no_pieces(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], []))
        )
        == []
    )
