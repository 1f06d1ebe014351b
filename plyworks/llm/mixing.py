"""Mix sources according to target weights by sampling whole documents to fill each source's word budget."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions.arrays import prevent_inlining
from plyworks.llm.arrays import sizes_to_offsets
from plyworks.llm.joins import look_up
from plyworks.llm.knapsack import fit_budget
from plyworks.llm.words import WORD_PATTERN, text_or_empty
from plyworks.runtime.session import get_shuffle_partitions
from plyworks.runtime.workspace import materialize

MAX_EPOCHS = 3

# Takes a DataFrame with one row per ``source``, including its ``source_size``, and adds a ``weight`` column.
WeightFn = Callable[[DataFrame], DataFrame]

_SIZE_CLASS_KEYS = ["source_key", "size"]


def cyclic_weights(*weights: float) -> WeightFn:
    """Assign weights round-robin to sources sorted in code-point order, nulls last.

    There may be as many sources as hosts, so rows are numbered within range partitions. Only one count per
    partition is collected to the driver.
    """

    def add_weights(sources_df: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned_df = materialize(
            sources_df.repartitionByRange(order).withColumn(
                "range", F.spark_partition_id()
            )
        )
        counts = dict(partitioned_df.groupBy("range").count().collect())
        offsets = sizes_to_offsets(
            [
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0))
            ]
        ) % len(weights)
        row_index = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
        weight_index = (F.lit(offsets.tolist())[F.col("range")] + row_index) % len(
            weights
        )
        return partitioned_df.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("range")

    return add_weights


def named_weights(weights: dict[str | None, float]) -> WeightFn:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    terms = (
        F.col("source").eqNullSafe(name).cast("int") * float(weight)
        for name, weight in weights.items()
    )
    weight = sum(terms, F.lit(0.0))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFn,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each input row as a ``document`` struct with its ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts. The budget, ``budget_share`` times the total word count, is allocated to sources by
    weight. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources. Each source contributes as many full epochs as fit in its target. The remainder is filled with
    documents, sampled using ``seed``, whose total size comes closest to it.

    A null source is treated as a separate source. Word counts cover the full text; a null or blank text has size 0
    and is included once if its source has a positive target. Rows with the same ID and text are indistinguishable
    and are sampled together, so these duplicates can overshoot a target. The result doesn't depend on partitioning
    or on other columns.
    """
    source = F.col("source").cast("string")
    text = text_or_empty("text")
    sized_docs_df = documents.select(
        F.struct("*").alias("document"),
        source.alias("source"),
        F.xxhash64(source).alias("source_key"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text).alias("draw"),
        prevent_inlining(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")).alias(
            "size"
        ),
    )
    # Range buckets preserve the sampling hash order and spread documents with the same source and size over all tasks.
    bucket = F.floor(
        F.shiftright("draw", 32)
        / 2**32
        * get_shuffle_partitions(documents.sparkSession)
    )
    sizes_df = materialize(sized_docs_df.drop("document").withColumn("slice", bucket))
    buckets_df = materialize(
        sizes_df.groupBy("source", *_SIZE_CLASS_KEYS, "slice").count()
    )
    sources_df = buckets_df.groupBy("source", "source_key").agg(
        F.expr("sum(size * count) AS source_size")
    )
    targets_df = _compute_targets(
        materialize(weight_fn(sources_df)), budget_share, max_epochs
    )
    quotas_df = materialize(
        _compute_quotas(
            buckets_df.groupBy(*_SIZE_CLASS_KEYS).agg(F.sum("count").alias("count")),
            targets_df,
            seed,
        )
    )
    size_classes_df = quotas_df.join(
        _compute_sampling_cutoffs(sizes_df, buckets_df, quotas_df),
        _SIZE_CLASS_KEYS,
        "left",
    )
    sampled_copies = F.expr(
        "match.epochs + int(nvl(row.draw <= match.last_draw, false))"
    )
    copies = (
        F.when(F.col("row.size") > 0, sampled_copies)
        .otherwise(F.expr("bigint(match.target > 0)"))
        .alias("copies")
    )
    plan_df = look_up(
        sized_docs_df,
        size_classes_df,
        F.col("draw"),
        **_columns_by_name(*_SIZE_CLASS_KEYS)
    )
    return plan_df.select(
        "row.document", "row.size", "match.source_size", "match.target", copies
    )


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFn,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating each document as specified by ``plan_mix`` and preserving all columns."""
    plan_df = plan_mix(documents, weight_fn, budget_share, max_epochs, seed)
    return plan_df.selectExpr(
        "document", "explode(array_repeat(true, int(copies)))"
    ).select("document.*")


def _columns_by_name(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def _compute_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The level (words per unit of weight) is raised until the uncapped sources use up the remaining budget.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.greatest("weight", F.lit(0.0))
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.select(
                "source_key",
                "source_size",
                F.least(cap, weight * level).alias("target"),
            )
        level = next_level


def _compute_quotas(
    size_classes_df: DataFrame, targets_df: DataFrame, seed: int
) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of documents that get one extra copy, per source and size.

    Groups stay small: each has one row per distinct size, and a source of n words has fewer than sqrt(2n) + 1 sizes.
    """

    def compute_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        epochs, remainder = divmod(
            round(group["target"][0].as_py()), max(group["source_size"][0].as_py(), 1)
        )
        quota = fit_budget(
            group["size"].to_numpy(), group["count"].to_numpy(), remainder, seed
        )
        return group.append_column(
            "epochs", [np.full(len(quota), epochs)]
        ).append_column("quota", [quota])

    schema = "source_key long, size long, count long, source_size long, target double, epochs long, quota long"
    return (
        size_classes_df.join(targets_df, "source_key")
        .groupBy("source_key")
        .applyInArrow(compute_source_quotas, schema)
        .drop("count")
    )


def _compute_sampling_cutoffs(
    sizes_df: DataFrame, buckets_df: DataFrame, quotas_df: DataFrame
) -> DataFrame:
    """Find the sampling hash at which each quota is reached. Only the bucket containing that cutoff is sorted."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_SIZE_CLASS_KEYS).orderBy("slice")
    ) - F.col("count")
    remaining_quotas_df = buckets_df.join(quotas_df, _SIZE_CLASS_KEYS).withColumn(
        "places", F.col("quota") - preceding_count
    )
    cutoff_buckets_df = remaining_quotas_df.filter("places BETWEEN 1 AND count").select(
        *_SIZE_CLASS_KEYS, "slice", "places"
    )
    candidates_df = look_up(
        sizes_df, cutoff_buckets_df, **_columns_by_name(*_SIZE_CLASS_KEYS, "slice")
    ).filter("match IS NOT NULL")
    row_number = F.row_number().over(
        Window.partitionBy(*_SIZE_CLASS_KEYS).orderBy("last_draw")
    )
    ranked_df = candidates_df.selectExpr("match.*", "row.draw AS last_draw").withColumn(
        "turn", row_number
    )
    return ranked_df.filter("turn = places").select(*_SIZE_CLASS_KEYS, "last_draw")
