"""End-to-end pipeline tests on a small corpus with one test case per stage. The email address is synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from feedloom.scratch import stage
from tests.frames import create_df, rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

BENCHMARK_ITEM = generate_text(500, 20)
PII_TEXT = f"{generate_text(103, 300)} Write to ann@example.org."
ROWS = [
    *((n, generate_text(n + 10, 100 + n), "en", "web") for n in range(70)),
    (100, generate_text(100).upper(), "en", "web"),
    (101, generate_text(10, 100), "en", "mirror"),
    (102, f"{generate_text(102)} {BENCHMARK_ITEM}", "en", "web"),
    (103, PII_TEXT, "en", "web"),
    *make_edge_case_rows(),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, tokenizer, folder):
    docs_df = documents(spark, ROWS)
    columns, stage_outputs = docs_df.columns, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, folder), name)
        stage_outputs[name] = docs_df
    ids_by_stage = {
        name: [doc_id for (doc_id,) in rows(df, "doc_id")]
        for name, df in stage_outputs.items()
    }
    assert ids_by_stage["quality_rules"] == [
        None,
        *range(70),
        101,
        102,
        103,
        9009,
        9100,
        9100,
        9101,
        9101,
    ]
    assert ids_by_stage["near_dedup"] == [
        None,
        *range(70),
        102,
        103,
        9009,
        9100,
        9101,
        9101,
    ]
    assert ids_by_stage["decontamination"] == [
        None,
        *range(70),
        103,
        9009,
        9100,
        9101,
        9101,
    ]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["pii_redaction"]
        == ids_by_stage["bpe_encoding"]
    )

    redacted = PII_TEXT.replace("ann@example.org", "[EMAIL]")
    assert rows(
        stage_outputs["pii_redaction"].filter("doc_id = 103"), "text", "n_chars"
    ) == [(redacted, len(redacted))]
    assert (
        docs_df.filter("doc_id = 103").first().token_ids
        == tokenizer.encode(pa.array([redacted]))[0].as_py()
    )


def test_pipeline_handles_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
