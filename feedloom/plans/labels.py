"""Jobs that maintain the label-to-category map."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from feedloom.operators import labels
from feedloom.operators.categories import CategoryEdits
from feedloom.plans.mart import refresh_mart
from feedloom.schemas import (
    CATEGORIES,
    CATEGORY_MAP,
    LABEL_DECISIONS,
    NEWS,
    QUARANTINED_EDITS,
)
from feedloom.scratch import materialize
from feedloom.sources.warehouse import Warehouse


def register_labels(store: Warehouse, observed_labels: DataFrame | None = None) -> None:
    """Insert new labels from ``observed_labels`` (default: the stored news), leaving existing mappings unchanged."""
    observed_labels = store.read(NEWS) if observed_labels is None else observed_labels
    store.append(
        CATEGORY_MAP,
        labels.build_missing_map_rows(store.read(CATEGORY_MAP), observed_labels),
    )


def edit_categories(
    store: Warehouse, edits: CategoryEdits, sources: Sequence[str], as_of: int
) -> None:
    """Rename and add categories and assign labels to them in one commit, then republish the mart."""
    categories = materialize(
        edits.apply_to_categories(store.read(CATEGORIES), store.read(CATEGORY_MAP))
    )
    assign_labels = edits.label_assigner(categories)
    # Also overwrite earlier curator decisions for these labels, or the next merge of edits would restore them.
    mapping_tables = filter(store.has, (CATEGORY_MAP, LABEL_DECISIONS))
    store.together(
        partial(store.replace, CATEGORIES, categories),
        *[
            partial(store.replace, table, assign_labels(store.read(table)))
            for table in mapping_tables
        ],
    )
    refresh_mart(store, sources, as_of)


def apply_label_edits(store: Warehouse, edits: DataFrame) -> None:
    """Upsert valid curator edits into the category map and quarantine the invalid ones.

    The latest decision for each label is persisted, so a late-arriving older edit never overwrites a newer one.
    """
    validation_results = materialize(
        labels.validate_edits(edits, store.read(CATEGORIES))
    )
    valid_edits = validation_results.filter("reason IS NULL").drop("reason")
    decisions = materialize(
        labels.get_latest_edits(store.read(LABEL_DECISIONS).unionByName(valid_edits))
    )
    store.together(
        lambda: store.append_missing(
            QUARANTINED_EDITS,
            validation_results.filter("reason IS NOT NULL"),
            ["edit_id"],
        ),
        lambda: store.replace(LABEL_DECISIONS, decisions),
        lambda: store.replace(
            CATEGORY_MAP,
            labels.upsert_label_decisions(store.read(CATEGORY_MAP), decisions),
        ),
    )
