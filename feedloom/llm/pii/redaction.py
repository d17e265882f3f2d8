"""PII detection and redaction using gradient-boosted trees over candidate spans.

Generators produce overlapping candidate spans, and the trees score each one from its format and context. A threshold
per PII kind, calibrated on held-out examples, selects the spans to redact in addition to the standard pattern matches.
The model is only a few kilobytes and is serialized with the tasks, so no shuffle is needed.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import apply_text_udf
from feedloom.llm.pii.boosting import BoostedTrees
from feedloom.llm.pii.candidates import TRIGGER, extract_features, generate_candidates
from feedloom.llm.pii.examples import generate_synthetic_examples
from feedloom.llm.pii.patterns import PII_KINDS, Span, find_standard_spans
from feedloom.llm.sampling import SampleLimit, sample_labelled_documents

_SPANS = "array<struct<kind: string, start: bigint, end: bigint, is_standard: boolean>>"
_ARROW_SPANS = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int64", "end": "int64", "is_standard": "bool"}
    )
)
_CANDIDATES_AT_ONCE = 20_000
_CALIBRATION_SHARE = 4


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, list[Span]]], precision: float = 0.97
    ) -> "SpanModel":
        """Fit the model on texts and their ground-truth spans.

        Every fourth text is held out for calibration. Each kind uses the lowest threshold, starting at 0.5, at which
        the accepted held-out candidates reach ``precision``.
        """
        features, targets, kinds, held_out = [], [], [], []
        for index, (text, spans) in enumerate(examples):
            for candidate in generate_candidates(text, 0, len(text)):
                features.append(extract_features(text, candidate))
                targets.append(candidate in spans)
                kinds.append(candidate.kind)
                held_out.append(index % _CALIBRATION_SHARE == 0)
        features, targets, kinds, held_out = (
            np.array(features, float),
            np.array(targets),
            np.array(kinds),
            np.array(held_out),
        )
        trees = BoostedTrees.fit(features[~held_out], targets[~held_out])
        scores = trees.probabilities(features)
        masks = {kind: held_out & (kinds == kind) for kind in PII_KINDS}
        return cls(
            trees,
            {
                kind: _threshold_for_precision(scores[mask], targets[mask], precision)
                for kind, mask in masks.items()
            },
        )

    def spans(self, texts: pa.Array) -> dict[int, list[tuple[str, int, int, bool]]]:
        """Return sorted (kind, start, end, is_standard) tuples by row index, omitting texts without spans."""
        rows = np.flatnonzero(pc.match_substring_regex(texts, TRIGGER).to_numpy(False))
        matched_texts = dict(zip(rows.tolist(), texts.take(rows).to_pylist()))
        lines = {
            row: list(_find_candidate_lines(text))
            for row, text in matched_texts.items()
        }

        accepted = {row: [] for row in matched_texts}
        candidates = (
            (row, s)
            for row, text in matched_texts.items()
            for line in lines[row]
            for s in generate_candidates(text, *line)
        )
        while batch := list(islice(candidates, _CANDIDATES_AT_ONCE)):
            features = np.array(
                [extract_features(matched_texts[row], span) for row, span in batch],
                float,
            )
            for (row, span), score in zip(batch, self.trees.probabilities(features)):
                if score >= self.thresholds[span.kind]:
                    accepted[row].append((-score, span))

        spans_by_row = {}
        for row, text in matched_texts.items():
            standard_spans = {
                span for line in lines[row] for span in find_standard_spans(text, *line)
            }
            spans = standard_spans | _select_non_overlapping(
                [span for _, span in sorted(accepted[row])], standard_spans, len(text)
            )
            sorted_spans = sorted(
                spans,
                key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
            )
            spans_by_row[row] = [
                (*span, span in standard_spans) for span in sorted_spans
            ]
        return {row: spans for row, spans in spans_by_row.items() if spans}


def fit_span_model(
    annotated: DataFrame | None = None, limit: SampleLimit = SampleLimit()
) -> SpanModel:
    """Fit a span model on synthetic examples plus, if given, a sample of ``annotated`` (doc_id, text, spans).

    The sample is capped by ``limit``. Each element of ``spans`` has a ``kind``, a ``start`` and an ``end``; a null
    array is treated as empty.
    """
    examples = list(generate_synthetic_examples())
    if annotated is not None:
        labels = annotated.select(
            "doc_id", F.coalesce(F.size("spans") > 0, F.lit(False)).alias("label")
        )
        for row in sample_labelled_documents(
            annotated, labels, limit, F.col("spans")
        ).to_pylist():
            examples.append(
                (
                    row["text"],
                    [Span(*map(span.get, Span._fields)) for span in row["spans"] or []],
                )
            )
    return SpanModel.fit(examples)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``spans``, the PII detected in each row's full ``text``, sorted by ``start`` and then ``kind``.

    ``is_standard`` flags standard pattern matches, which may overlap each other. Model-detected spans never overlap
    each other, and overlap a standard span only if they fully contain it. Null and empty texts have no spans. Rows
    are processed independently, so duplicate rows and other columns are preserved.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = model.spans(texts)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _ARROW_SPANS
        )

    return documents.withColumn("spans", apply_text_udf(find_spans, _SPANS))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = {
            row: _redact_spans(texts[row].as_py(), spans)
            for row, spans in model.spans(texts).items()
        }
        return pa.array([redacted.get(row) for row in range(len(texts))], pa.string())

    return documents.withColumn(
        "text", F.coalesce(apply_text_udf(redact, "string"), "text")
    )


def _threshold_for_precision(
    scores: np.ndarray, targets: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        accepted = targets[scores >= threshold]
        if accepted.sum() >= precision * len(accepted):
            return float(threshold)
    return 1.0


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    trigger, end = re.compile(TRIGGER), 0
    while match := trigger.search(text, end):
        end = text.find("\n", match.start()) + 1 or len(text)
        yield text.rfind("\n", 0, match.start()) + 1, end


def _select_non_overlapping(
    ranked_spans: list[Span], standard_spans: set[Span], text_length: int
) -> set[Span]:
    """Greedily select spans, best first, skipping any that split a standard span or overlap an earlier selection."""
    splits_standard = np.zeros(text_length + 1, bool)
    covered = np.zeros(text_length, bool)
    selected = set()
    for span in standard_spans:
        splits_standard[span.start + 1 : span.end] = True
    standard_ranges = {span[1:] for span in standard_spans}
    for span in ranked_spans:
        if not (
            splits_standard[span.start]
            or splits_standard[span.end]
            or covered[span.start : span.end].any()
        ):
            covered[span.start : span.end] = True
            if span[1:] not in standard_ranges:
                selected.add(span)
    return selected


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
