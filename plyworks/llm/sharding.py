"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., TODS 1979).

A bucket is a prefix of the hash of id and text, and its number is that prefix with a leading 1 bit: bucket 1 holds
everything, and bucket b splits into 2b and 2b + 1. Only oversized buckets are split, so a document moves to
another shard only when its own shard overflows.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.llm.joins import look_up
from plyworks.llm.words import text_or_empty
from plyworks.runtime.folders import literal
from plyworks.runtime.workspace import materialize

SHARD_BYTES = 32 * 2**20
SHARD_COLUMNS = ("shard", "shard_depth", "shard_bytes")

_HASH_BITS = 62
# Extra directory bits beyond what uniform buckets would need, so that one level is almost always enough.
_SPARE_BITS = 2


class DirectoryLevel(NamedTuple):
    """A mapping from ``entry`` (a ``depth``-bit hash prefix) to shard, excluding entries split by a deeper level."""

    depth: int
    entries: DataFrame


def document_size_bytes() -> Column:
    """Return the document size counted towards the shard limit: the UTF-8 bytes of its text plus 8 for its id."""
    return F.octet_length(text_or_empty("text")).cast("long") + 8


def hash_prefix(
    id_col: str = "doc_id", text_col: str = "text", depth: int = _HASH_BITS
) -> Column:
    """Return a document's bucket at ``depth``. Hashing both id and text avoids skew when either is frequent."""
    key = F.xxhash64(F.col(id_col).cast("long"), text_or_empty(text_col))
    hash_code = F.shiftrightunsigned(key, 64 - _HASH_BITS).bitwiseOR(1 << _HASH_BITS)
    return F.shiftright(hash_code, _HASH_BITS - depth)


def build_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES
) -> list[DirectoryLevel]:
    """Split buckets until each fits within ``max_bytes`` or holds a single document.

    One aggregation by the longest prefix resolves many splits, since a bucket's size is the sum of its children's.
    Buckets that still overflow get another level, so a few long documents don't double the whole directory.
    """
    pending_df = materialize(
        documents.select(
            hash_prefix().alias("code"), document_size_bytes().alias("bytes")
        )
    )
    levels = []
    min_depth = 0
    largest_bucket_bytes = pending_df.agg(F.sum("bytes")).first()[0] or 1
    while largest_bucket_bytes:
        depth = min(
            min_depth
            + max(math.ceil(math.log2(largest_bucket_bytes / max_bytes)), 0)
            + _SPARE_BITS,
            _HASH_BITS,
        )
        entry = F.shiftright("code", _HASH_BITS - depth)
        buckets_df = materialize(
            _split_buckets(
                pending_df.withColumn("entry", entry), min_depth, depth, max_bytes
            )
        )
        entry_range_expr = f"sequence(shiftleft(bucket, {depth} - depth), shiftleft(bucket + 1, {depth} - depth) - 1)"
        shards_df = buckets_df.filter("NOT overflows").selectExpr(
            f"explode({entry_range_expr})", "bucket", "depth", "bytes"
        )
        levels.append(DirectoryLevel(depth, shards_df.toDF("entry", *SHARD_COLUMNS)))
        overflow_df = buckets_df.filter(f"overflows AND depth = {depth}").select(
            "bucket", "bytes"
        )
        min_depth = depth + 1
        largest_bucket_bytes = overflow_df.agg(F.max("bytes")).first()[0]
        if largest_bucket_bytes:
            pending_df = materialize(
                look_up(pending_df, overflow_df, bucket=entry)
                .filter("match IS NOT NULL")
                .select("row.*")
            )
    return levels


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``, ``shard_depth`` (number of hash bits) and ``shard_bytes`` (shard size) to each document.

    Rows with the same id (including null) and text are duplicates and share a shard. A shard exceeds the limit only
    if it holds a single document that is too large, counting its duplicates. Null text is treated as empty, and empty
    input yields no shards. Existing columns are preserved, but any named like the three new ones are replaced.
    """
    assigned_df = documents.select(
        F.struct("*").alias("document"), F.lit(None).alias("place")
    )
    for depth, entries_df in build_directory(documents, max_bytes):
        joined_df = look_up(
            assigned_df,
            entries_df,
            entry=hash_prefix("document.doc_id", "document.text", depth),
        )
        assigned_df = joined_df.select(
            "row.document", F.coalesce("row.place", "match").alias("place")
        )
    passthrough_cols = (
        F.col("document")[name].alias(name)
        for name in documents.columns
        if name.lower() not in SHARD_COLUMNS
    )
    return assigned_df.select(
        *passthrough_cols, *(F.col("place")[name].alias(name) for name in SHARD_COLUMNS)
    )


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to a new directory, sorted by id hash, and read the rows back."""
    assigned_df = assign_shards(documents, max_bytes)
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64("doc_id"), "text"
    )
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    written_df = documents.sparkSession.read.schema(assigned_df.schema).parquet(
        literal(path)
    )
    return written_df.to(assigned_df.schema)


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets created by splits from ``min_depth`` to ``max_depth``, each with an ``overflows`` flag."""
    agg_exprs = (
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    candidates_df = (
        df.withColumns({"low": F.col("code"), "high": F.col("code")})
        .groupBy("entry")
        .agg(*agg_exprs)
        .selectExpr("*", f"explode(sequence({min_depth}, {max_depth})) AS depth")
        .groupBy(F.expr(f"shiftright(entry, {max_depth} - depth) AS bucket"), "depth")
        .agg(*agg_exprs)
    )
    sibling_window = Window.partitionBy(F.shiftright("bucket", 1))
    parent_was_split = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )
    buckets_df = candidates_df.withColumn(
        "made", parent_was_split | (F.col("depth") == 0)
    ).filter("made")
    return buckets_df.selectExpr(
        "bucket", "depth", "bytes", f"bytes > {max_bytes} AND low < high AS overflows"
    )
