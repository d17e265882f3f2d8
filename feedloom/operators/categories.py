"""Rename, add and assign shared categories."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.ordered import assign_surrogate_keys
from feedloom.schemas import CATEGORIES, MAX_LABEL_LENGTH


@dataclass(frozen=True)
class CategoryEdits:
    """Category renames (old name to new name), ordered additions and assignments (label to category name).

    Names and labels are matched exactly. Edits that are not idempotent, such as renaming A to B and B to C, are
    rejected.
    """

    renames: Mapping[str, str] = field(default_factory=dict)
    additions: Sequence[str] = ()
    assignments: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        for name in (
            *self.renames.values(),
            *self.additions,
            *self.assignments.values(),
        ):
            if name is None or len(name) > MAX_LABEL_LENGTH:
                raise ValueError(
                    f"a category needs a name of at most {MAX_LABEL_LENGTH} characters, not {name!r}"
                )
            if self.renames.get(name, name) != name:
                raise ValueError(f"{name!r} is both wanted and renamed")

    def apply_to_categories(
        self, categories: DataFrame, category_map: DataFrame
    ) -> DataFrame:
        """Apply renames and additions. New ids start after all ids in use, including orphaned ids in ``category_map``."""
        name = F.col("category_name")
        renamed = categories.withColumn(
            "category_name", F.coalesce(_map_lookup(name, self.renames), name)
        )
        exploded_names = F.posexplode(
            F.lit(list(dict.fromkeys(self.additions))).cast("array<string>")
        )
        requested = categories.sparkSession.range(1).select(
            exploded_names.alias("place", "category_name")
        )
        used_ids = categories.select("category_id").union(
            category_map.select("category_id")
        )
        added = assign_surrogate_keys(
            requested.join(renamed, "category_name", "left_anti"),
            used_ids,
            "category_id",
            ["place"],
        )
        return renamed.unionByName(added.select(CATEGORIES.columns))

    def label_assigner(self, categories: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that sets ``category_id`` on the assigned labels, regardless of source.

        If several categories have the assigned name, the smallest id is used.
        """
        target_categories = categories.filter(
            F.col("category_name").isin(*self.assignments.values())
        )
        id_by_name = dict(
            target_categories.groupBy("category_name")
            .agg(F.min("category_id"))
            .collect()
        )
        if unknown_names := sorted(set(self.assignments.values()) - set(id_by_name)):
            raise ValueError(
                f"labels are assigned to categories that do not exist: {unknown_names}"
            )
        assigned_id = _map_lookup(
            F.col("raw_category"),
            {label: id_by_name[name] for label, name in self.assignments.items()},
        )
        return lambda labels: labels.withColumn(
            "category_id", F.coalesce(assigned_id, "category_id")
        )


def diff_categories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the categories in ``after`` with an ``action`` column: 'added', 'renamed' or 'kept'."""
    old_name = F.col("earlier_name")
    action = (
        F.when(old_name.isNull(), "added")
        .when(old_name != F.col("category_name"), "renamed")
        .otherwise("kept")
    )
    joined = after.join(
        before.toDF("category_id", "earlier_name"), "category_id", "left"
    )
    return joined.select(*CATEGORIES.columns, action.alias("action"))


def _map_lookup(key: Column, mapping: Mapping[str, str | int]) -> Column:
    return (
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]
        if mapping
        else F.lit(None)
    )
