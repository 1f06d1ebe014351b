"""Helpers for array expressions and for avoiding repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across CASE branches or lambdas, so an expensive regex
    would otherwise be evaluated repeatedly.
    """
    return F.transform(F.array(value), body)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream filters or aggregates."""
    return F.explode(F.array(value))


def first_occurrence_mask(keys: Column) -> Column:
    """Return a boolean array marking the first occurrence of each key. Keys must not be null.

    Sorting makes duplicate keys adjacent, which keeps the cost near linear in the array length.
    """

    def mask_from_sorted(sorted_entries: Column) -> Column:
        def mark_first(entry: Column, i: Column) -> Column:
            return F.struct(
                entry["index"],
                (~entry["key"].eqNullSafe(F.get(sorted_entries, i - 1)["key"])).alias(
                    "first"
                ),
            )

        return F.sort_array(F.transform(sorted_entries, mark_first))["first"]

    def build_mask(arr: Column) -> Column:
        entries = F.sort_array(
            F.transform(
                arr, lambda key, index: F.struct(key.alias("key"), index.alias("index"))
            )
        )
        all_distinct = F.size(F.array_distinct(arr)) == F.size(arr)
        return F.when(all_distinct, F.array_repeat(F.lit(True), F.size(arr))).otherwise(
            let(entries, mask_from_sorted)
        )

    return let(keys, build_mask)


def deduplicate_by_key(items: Column, keys: Column) -> Column:
    """Deduplicate ``items`` by the parallel array ``keys``, keeping the first item for each key."""
    return let(
        first_occurrence_mask(keys),
        lambda is_first: F.filter(items, lambda _, index: is_first[index]),
    )
