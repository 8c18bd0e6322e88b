"""End-to-end tests that the packed sequences reflect every pipeline stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.llm.test_packing import assert_packs
from tests.support.frames import create_df
from tilltrail.llm.tables import SCHEMAS


@pytest.fixture
def data_dir(spark, tmp_path):
    labels_df = create_df(spark, SCHEMAS["labels"], [(1, 1, 0), (None, None, None)])
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_removes_toxicity_duplicates_and_pii_and_preserves_clean_documents(
    spark, data_dir
):
    clean_text = generate_text(1, 3000)
    passage = generate_text(2, 60)
    # The insult and the email address are synthetic test data.
    rows = [
        (0, f"You worthless idiot. {passage}"),
        (1, clean_text),
        (2, clean_text),
        (3, f"{clean_text} more"),
        (4, f"{generate_text(4, 90)}:{passage}"),
        (5, f"{generate_text(5, 90)};{passage}"),
        (6, "write to ann@mail.example today"),
    ]
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    pieces_df = corpus_pipeline.run(spark, data_dir)
    assert_packs(
        pieces_df.collect(),
        [
            rows[1],
            rows[4],
            (5, f"{generate_text(5, 90)};"),
            (6, "write to <EMAIL> today"),
        ],
    )
    output_dir = Path(pieces_df.inputFiles()[0].removeprefix("file:")).parents[1]
    assert {folder.name for folder in output_dir.iterdir()} == {
        name for name, _ in corpus_pipeline.PIPELINE_STAGES
    }


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(EDGE_CASE_ROWS, [16, 11, 11, 11]), ([], [0, 0, 0, 0])],
    ids=["odd", "empty"],
)
def test_stages_preserve_schema_on_edge_case_input(spark, data_dir, rows, counts):
    docs = create_edge_case_documents_df(spark, rows)
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    for (name, stage), expected_count in zip(cleaning_stages, counts, strict=True):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df = docs
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert (docs.dtypes, docs.count()) == (input_df.dtypes, expected_count)
    assert_packs(
        packing_stage(spark, docs, data_dir).collect(),
        docs.select("doc_id", "text").collect(),
    )
