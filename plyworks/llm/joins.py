"""Helpers for joining filter decisions and statistics back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.operators.skew import salted_join
from plyworks.runtime.workspace import materialize

# Session config for the maximum row count at which a narrow, numeric lookup table is broadcast.
BROADCAST_ROWS_SETTING = "spark.plyworks.broadcastRows"
BROADCAST_ROWS = 500_000


def look_up(
    df: DataFrame, lookup_df: DataFrame, spread_by: Column | None = None, **keys: Column
) -> DataFrame:
    """Left-join ``df`` to a lookup table, returning the structs ``row`` and ``match`` (null if unmatched).

    Each ``name=value`` is a null-safe join key matching the lookup column ``name`` to an expression on ``df``.
    The lookup table must have one row per key and only numeric columns. It is materialized, counted and broadcast
    if small enough. Otherwise a shuffle join is used, salted by ``spread_by`` if given to mitigate skew. Each side
    is packed into a struct to avoid column name collisions.
    """
    materialized = materialize(lookup_df)
    matches = materialized.select(
        F.struct(*keys).alias("key"), F.struct("*").alias("match")
    )
    join_key = F.struct(
        *(
            value.cast(materialized.schema[name].dataType).alias(name)
            for name, value in keys.items()
        )
    )
    left_cols = [join_key.alias("key"), F.struct("*").alias("row")]
    if materialized.count() <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))
    ):
        joined = df.select(*left_cols).join(F.broadcast(matches), "key", "left")
    elif spread_by is None:
        joined = df.select(*left_cols).join(matches, "key", "left")
    else:
        joined = salted_join(
            df.select(*left_cols, spread_by.alias("spread")),
            matches,
            ["key"],
            ["spread"],
            "left",
        )
    return joined.select("row", "match")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    joined = look_up(
        documents, rejected.select("doc_id").distinct(), doc_id=F.col("doc_id")
    )
    return joined.filter("match IS NULL").select("row.*")
