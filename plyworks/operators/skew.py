"""Utilities for skewed data, where a single key may account for a large share of all rows.

Hot keys are common here: games without an ID all share ``?``, every game passes through the start
position, and one bot can play a large share of a month's games.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyworks.runtime.session import (
    get_shuffle_partitions,
    repartition_if_small,
    choose_partition_count,
)
from plyworks.runtime.workspace import materialize

# Session config for the row count above which a key is skewed and is never shuffled to a single task.
SKEW_THRESHOLD_SETTING = "spark.plyworks.crowdedRows"
DEFAULT_SKEW_THRESHOLD = 10_000

# Tables with one small row per skewed key are broadcast if there are at most this many such keys.
MAX_BROADCAST_KEYS = 100_000

TILE_MEMBERS = 256


@dataclass(frozen=True)
class SkewedKeys:
    """Keys with too many rows for a single task. ``marks`` holds their hashes, or ``None`` if there is no skew.

    A hash collision only routes a non-skewed key through the skew-handling path, which gives the same result.
    """

    keys: Sequence[str]
    marks: DataFrame | None
    few: bool = True

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect skewed keys eagerly, scanning only the key columns, so that non-skewed data gets the simple plan."""
        spark = df.sparkSession
        threshold = int(
            spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD))
        )
        skewed_hashes = (
            df.groupBy(F.xxhash64(*keys).alias("crowd"))
            .count()
            .filter(f"count > {threshold}")
            .drop("count")
        )
        collected_hashes = skewed_hashes.limit(MAX_BROADCAST_KEYS + 1).toArrow()
        if collected_hashes.num_rows > MAX_BROADCAST_KEYS:
            return cls(keys, materialize(skewed_hashes), few=False)
        return cls(
            keys,
            (
                F.broadcast(spark.createDataFrame(collected_hashes))
                if collected_hashes.num_rows
                else None
            ),
        )

    def __bool__(self) -> bool:
        return self.marks is not None

    def inside(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.marks, F.xxhash64(*self.keys) == F.col("crowd"), "left_semi"
        )

    def outside(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.marks, F.xxhash64(*self.keys) == F.col("crowd"), "left_anti"
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to a lookup table with at most one row per skewed key, without shuffling a key to a single task."""
        if self.few:
            return df.join(F.broadcast(materialize(lookup_df)), list(self.keys), how)
        # AQE splits a skewed partition only if the next operator doesn't rely on the join's output partitioning.
        return lookup_join(df, lookup_df, self.keys, how).hint("rebalance")

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join all rows to a lookup table with one row per key, using a regular join only for non-skewed keys."""
        if not self:
            return df.join(lookup_df, list(self.keys), how)
        skewed_result = self.join(self.inside(df), self.inside(lookup_df), how)
        return (
            self.outside(df)
            .join(lookup_df, list(self.keys), how)
            .unionByName(skewed_result)
        )

    def either_way(
        self,
        df: DataFrame,
        *other_dfs: DataFrame,
        ordinary: Callable[..., DataFrame],
        crowded: Callable[..., DataFrame],
    ) -> DataFrame:
        """Apply separate implementations of a transform to non-skewed and skewed keys, and union the results.

        ``ordinary`` receives each input's non-skewed rows and may process each group in one task, which usually
        takes a single shuffle. ``crowded`` receives the skewed rows and must keep each group distributed.
        """
        if not self:
            return ordinary(repartition_if_small(df, self.keys), *other_dfs)
        inputs = df, *other_dfs
        return ordinary(*map(self.outside, inputs)).unionByName(
            crowded(*map(self.inside, inputs))
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with one row per key, scanning ``df`` only once.

    The lookup table is materialized first, so Spark knows its size and broadcasts it if it is below the session's
    threshold. Otherwise both sides are shuffled, and adaptive query execution (AQE) splits the skewed partitions.
    """
    return df.join(materialize(lookup_df), list(keys), how)


def salted_join(
    df: DataFrame,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to an aggregate of the same input, in a single plan that reuses their shuffles.

    Rows are salted with a hash of ``spread_by``. Each aggregate row is replicated only for the salts that
    its key uses, so a rare key needs one copy and a hot key at most one per task.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), get_shuffle_partitions(df.sparkSession))
    )
    salts = salted.groupBy(*keys).agg(F.expr("collect_set(salt) AS salt"))
    replicated = aggregate_df.join(salts, list(keys)).withColumn(
        "salt", F.explode("salt")
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def segmented_lags(
    df: DataFrame,
    segment: Sequence[str],
    order: Sequence[str],
    **lags: tuple[str, Sequence[str]],
) -> DataFrame:
    """Add lag columns over groups too large for one window partition, ordered by ``segment``, then ``order``.

    ``name=(column, group_keys)`` adds the previous row's ``column`` within each group. Each segment is sorted
    independently, and only its last value is carried over to the next. Group and segment columns must not be null.
    """
    result = df
    for name, (column, group_keys) in lags.items():
        last_values = df.groupBy(*group_keys, *segment).agg(
            F.max_by(column, F.struct(*order)).alias(name)
        )
        carryover = last_values.withColumn(
            name, F.lag(name).over(Window.partitionBy(*group_keys).orderBy(*segment))
        )
        segment_window = Window.partitionBy(*group_keys, *segment).orderBy(*order)
        lag_value = F.when(
            F.row_number().over(segment_window) > 1, F.lag(column).over(segment_window)
        ).otherwise(F.col(name))
        result = result.join(carryover, [*group_keys, *segment]).withColumn(
            name, lag_value
        )
    return result


def lower_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute each group's exact lower ``median`` without shuffling all of its rows to a single task.

    A quantile sketch bounds the median to within a few ten-thousandths of the ranks. Clamping all values
    to those bounds preserves the median and leaves few distinct values to count.
    """
    bounds = F.percentile_approx(column, [0.4998, 0.5002], accuracy=50_000).alias(
        "bracket"
    )
    clamped = f"least(greatest({column}, bracket[0]), bracket[1])"
    median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {clamped}) AS median")
    return df.join(df.groupBy(*keys).agg(bounds), list(keys)).groupBy(*keys).agg(median)


def expand_group_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair of groups into all pairs of their members, ``member_a`` and ``member_b``.

    ``members`` has ``group``, ``copies`` (the group's size) and ``member``; ``pairs`` has ``group_a``,
    ``copies_a``, ``group_b`` and ``copies_b``. Groups are split into tiles, so that a large group's output is
    distributed across tasks and no task holds all of its members.
    """
    tile_id = F.expr(f"pmod(xxhash64(member), ceil(copies / {TILE_MEMBERS})) AS tile")
    tiles = members.groupBy("group", tile_id).agg(
        F.expr("collect_list(member) AS member")
    )
    for side in "ab":
        pairs = pairs.withColumn(
            "tile",
            F.expr(f"explode(sequence(0L, ceil(copies_{side} / {TILE_MEMBERS}) - 1))"),
        )
        side_tiles = tiles.withColumnsRenamed(
            {"group": f"group_{side}", "member": f"member_{side}"}
        )
        pairs = pairs.join(side_tiles.hint("merge"), [f"group_{side}", "tile"]).drop(
            "tile"
        )
    repartitioned = pairs.repartition(
        choose_partition_count(pairs), F.array_min("member_a"), F.array_min("member_b")
    )
    return repartitioned.withColumn("member_a", F.explode("member_a")).withColumn(
        "member_b", F.explode("member_b")
    )
