import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm.quality_rules import drop_low_quality, evaluate_quality
from feedloom.llm.robust_covariance import RobustCovariance
from feedloom.llm.text_statistics import text_statistics
from tests.comparing import assert_same_rows
from tests.frames import create_df, rows
from tests.llm import models
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Synthetic, deliberately corrupted text.
NUMERIC_TEXT = " ".join(map(str, range(900, 990)))
LOW_QUALITY_TEXTS = [
    generate_text(1).upper(),
    generate_text(2).replace(" ", " | "),
    generate_text(3).replace(" ", "### "),
    NUMERIC_TEXT,
]


def table(seed: int) -> str:
    return generate_text(seed).replace(" ", " | ")


def test_robust_covariance_recovers_true_parameters_with_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    true_params = {
        "even": ([0, 0, 0], np.eye(3)),
        "tilted": ([5, -2, 1], [[4, 1.8, 0], [1.8, 1, 0], [0, 0, 0.25]]),
    }
    points = [
        (group, point)
        for group, params in true_params.items()
        for point in rng.multivariate_normal(*params, 3000)
    ]
    points += [("even", point + 9) for point in rng.normal(size=(1500, 3))]
    points = create_df(
        spark,
        "group string, point array<double>",
        [(group, p.round(2).tolist()) for group, p in points],
    )
    fitted = {
        row.group: row
        for row in RobustCovariance([0.05] * 3, tolerance=0.01).fit(points).collect()
    }
    assert {group: row.size for group, row in fitted.items()} == {
        "even": 4500,
        "tilted": 3000,
    }
    covariances = {
        group: np.linalg.inv(np.reshape(row.precision, (3, 3)))
        for group, row in fitted.items()
    }
    for group, row in fitted.items():
        assert row.centre == pytest.approx(true_params[group][0], abs=0.2)
        assert row.log_det == pytest.approx(np.linalg.slogdet(covariances[group])[1])
    assert covariances["tilted"] == pytest.approx(
        np.array(true_params["tilted"][1]), abs=0.5
    )


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(1, 25)} {generate_text(2, 50)}"
    )
    input_rows = [
        *make_edge_case_rows(),
        (1, "x y z " * 5000),
        (2, half_repeated),
        (3, generate_text(3, 49)),
    ]
    results = (
        evaluate_quality(documents(spark, input_rows))
        .select("doc_id", *BASE_METRIC_COLUMNS, "kept")
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in results],
        [(doc_id, *models.compute_base_metrics(text)) for doc_id, text in input_rows],
    )
    assert {row.kept for row in results if row.base_failed} == {False}
    assert {row.kept for row in results if row.doc_id in (9100, 9101)} == {True}


def test_detects_outliers_per_group(spark):
    input_rows = [(n, generate_text(n, 60 + 9 * n), "en", "blogs") for n in range(80)]
    input_rows += [
        (100 + n, text, "en", "blogs") for n, text in enumerate(LOW_QUALITY_TEXTS)
    ]
    input_rows += [(200 + n, table(n), "en", "tables") for n in range(25)]
    input_rows += [
        (300, generate_text(300), "en", "tiny"),
        (301, table(301), "en", "tiny"),
        (302, generate_text(302), None, None),
    ]
    # A large number of duplicates must not skew the group's baseline.
    input_rows += [(400 + n, LOW_QUALITY_TEXTS[0], "en", "blogs") for n in range(300)]
    source_df = documents(spark, input_rows)
    filtered_df = drop_low_quality(source_df, min_group_size=20)
    assert filtered_df.columns == source_df.columns
    assert rows(filtered_df, "doc_id") == list(
        zip([*range(80), *range(200, 225), 300, 302])
    )


def test_rejects_mostly_duplicate_short_lines_but_allows_single_duplicate_line(spark):
    def generate_lines(seed: int, line_count: int, words_per_line: int) -> list[str]:
        words = generate_text(seed, line_count * words_per_line).split()
        return [
            " ".join(words[start : start + words_per_line])
            for start in range(0, len(words), words_per_line)
        ]

    # Synthetic repetitive text: duplicates make up 60% of lines (45% of words) and 70% of lines (14% of words).
    repeated_phrase = "\n".join(
        [*generate_lines(100, 7, 9), *["tane riso mula kedo"] * 13]
    )
    repeated_word = "\n".join([*generate_lines(101, 5, 18), *["tane"] * 15])
    valid_text = "\n".join([*generate_lines(102, 5, 20), generate_lines(102, 5, 20)[0]])
    input_rows = [
        *((n, generate_text(n, 60 + 9 * n)) for n in range(80)),
        (100, repeated_phrase),
        (101, repeated_word),
        (102, valid_text),
    ]
    results = evaluate_quality(documents(spark, input_rows)).collect()
    assert not any(row.base_failed for row in results)
    assert sorted(row.doc_id for row in results if not row.kept) == [100, 101]


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_text_statistics_tokenizes_once_without_udfs_or_shuffles(spark, capsys):
    text_statistics(
        spark.range(1).withColumn("text", F.col("id").cast("string")), "id"
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange", plan)
    assert (plan.count("regexp_extract_all(text"), plan.count("sort_array(")) == (1, 1)
