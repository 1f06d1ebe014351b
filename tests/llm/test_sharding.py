"""Test sharding by extendible hashing against a recursive reference implementation."""

import pytest
import xxhash
from pyspark.sql import functions as F

from plyworks.llm.sharding import assign_shards, build_directory, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, make_dataframe


def split(texts: dict[int, bytes], max_bytes: int, bucket: int = 1) -> list[tuple]:
    depth = bucket.bit_length() - 1
    size = sum(len(text) + 8 for text in texts.values())
    if size <= max_bytes or len(texts) == 1:
        return [(doc_id, bucket, depth, size) for doc_id in texts]
    children = {}, {}
    for doc_id, text in texts.items():
        doc_hash = xxhash.xxh64_intdigest(
            text, xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        )
        children[doc_hash >> (63 - depth) & 1][doc_id] = text
    return split(children[0], max_bytes, 2 * bucket) + split(
        children[1], max_bytes, 2 * bucket + 1
    )


@pytest.mark.parametrize("limit", [700, 10**6])
def test_only_oversized_buckets_split(spark, limit):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(n, 150 if n % 20 == 0 else n % 30) for n in range(200)),
    ]
    encoded = {doc_id: (text or "").encode() for doc_id, text in enumerate(texts)}
    sharded_df = assign_shards(documents(spark, texts), limit)
    assert_same_rows(
        sharded_df.select("doc_id", "shard", "shard_depth", "shard_bytes"),
        split(encoded, limit),
    )


def test_equal_sized_documents_need_one_directory_level(spark):
    [level] = build_directory(
        spark.range(100_000).selectExpr("id AS doc_id", "'ab' AS text"), 10_000
    )
    assert level.entries.count() == 2**level.depth == 512


def test_skewed_ids_and_texts_stay_within_shard_size_limit(spark):
    rows = [
        row
        for n in range(200)
        for row in (
            (-1, generate_text(n, 10)),
            (n, "the same words"),
            (None, generate_text(n, 10)),
        )
    ]
    sizes = [
        row.shard_bytes
        for row in assign_shards(
            make_dataframe(spark, "documents", rows), 2000
        ).collect()
    ]
    assert len(sizes) == 600 and max(sizes) <= 2000


def test_write_shards_preserves_rows_and_colocates_duplicates(spark, tmp_path):
    rows = (
        [(n if n % 3 else None, generate_text(n, 20)) for n in range(40)]
        + [(None, None)]
        + [(99, "y" * 92)] * 30
    )
    input_df = make_dataframe(spark, "documents", rows)
    written_df = write_shards(
        input_df.withColumn("Shard", F.lit("mine")), str(tmp_path / "shards"), 1000
    )
    assert_same_rows(written_df.drop("shard", "shard_depth", "shard_bytes"), input_df)
    assert_same_rows(
        written_df.filter("shard_bytes > 1000")
        .select("doc_id", "shard_bytes")
        .distinct(),
        [(99, 3000)],
    )
    assert (
        len(list(tmp_path.glob("shards/*/part-*")))
        == written_df.select("shard").distinct().count()
    )
