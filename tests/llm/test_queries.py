"""Validate the corpus queries on the sample tables against SQL, brute-force references or held-out labels."""

import html
import re
import zlib

import duckdb
import pytest

from feedloom.llm import queries
from feedloom.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.comparing import ConcurrentQueryRunner, assert_same_rows, sample_folder
from tests.llm import models
from tests.llm.corpus import read_sample_rows
from tests.llm.test_bpe import expected as library_result


@pytest.fixture(scope="module")
def results(spark):
    """Start all queries concurrently and yield a function that returns a query's result rows."""
    with ConcurrentQueryRunner(spark, sample_folder("sf0.01")) as runner:
        for name, query in vars(queries).items():
            if list(getattr(query, "__annotations__", ())) == [
                "spark",
                "folder",
                "return",
            ]:
                runner.start(query)
        yield lambda query: runner.result(query).rows


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]


def test_contamination_matches_reference_sql(results):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_folder('sf0.01')}/{table}.parquet'"
            )
        expected = connection.sql(BENCHMARK_CONTAMINATION).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(results(queries.benchmark_contamination), expected)


def test_page_texts_match_article_element_text(results):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in read_sample_rows("pages")
    ]
    assert_same_rows(results(queries.page_texts), expected)


def test_quality_verdicts_match_reference_metrics_and_labels(results, texts):
    verdicts = results(queries.quality_verdicts)
    assert_same_rows(
        [row[:7] for row in verdicts],
        [(doc_id, *models.compute_base_metrics(text)) for doc_id, text in texts],
    )
    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    pairs = [
        (row.kept, labels[row.doc_id])
        for row in verdicts
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(predicted == label for predicted, label in pairs) >= 0.99 * len(pairs)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_f1"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.98),
        (queries.toxicity_scores, "toxic", 4, 2, 0.75),
    ],
)
def test_scores_meet_f1_threshold_on_held_out_labels(
    results, query, label, folds, fold, least_f1
):
    scored = results(query)
    labels = {row["doc_id"]: row[label] for row in read_sample_rows("labels")}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least_f1


def test_simhash_groups_match_brute_force(results, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in models.simhash_groups(texts)
    ]
    assert_same_rows(results(queries.simhash_groups), expected)


def test_tokens_match_reference_library_and_shard_token_count(results, texts):
    encoded = [
        (doc_id, *library_result(queries.TOKENIZER_FILE, text))
        for doc_id, text in texts
    ]
    expected = [
        (doc_id, len(ids), models.digest(" ".join(map(str, ids))), models.digest(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(results(queries.bpe_round_trip), expected)
    assert sum(row.n_tokens for row in results(queries.training_shards)) == sum(
        row[1] + 1 for row in expected
    )


def test_standard_pii_spans_match_brute_force_and_are_included_in_output(
    results, texts
):
    rows_by_id = {row.doc_id: row for row in results(queries.personal_data_spans)}
    for doc_id, text in texts:
        spans = models.find_standard_pii_spans(text)
        counts = [
            [kind for kind, *_ in spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            models.digest(",".join(serialized_spans)),
        )
        assert set(serialized_spans) <= set(rows_by_id[doc_id].spans.split(","))
        assert re.search(r"@|\d{3}|\d\.\d+\.\d", text) or not rows_by_id[doc_id].spans


def test_language_predictions_are_accurate_on_held_out_documents(results):
    languages = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    held_out = [row for row in results(queries.language_predictions) if row.held_out]
    assert (
        sum(row.lang_pred == languages[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )
