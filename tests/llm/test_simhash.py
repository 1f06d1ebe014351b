"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from plyworks.llm import queries
from plyworks.llm.components import label_components
from plyworks.llm.simhash import (
    anchor_offsets,
    drop_near_duplicates,
    group_fingerprints,
)
from tests.compare import assert_same_rows, read_table
from tests.llm.corpus import generate_text, make_dataframe

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    groups = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in groups else [root_id]
        groups.setdefault(root_id, root_id)
        while stack:
            current = fingerprints[stack.pop()]
            neighbours = [
                doc_id
                for doc_id in fingerprints
                if (current ^ fingerprints[doc_id]).bit_count() <= max_distance
                and doc_id not in groups
            ]
            groups |= dict.fromkeys(neighbours, root_id)
            stack += neighbours
    return groups


def test_anchor_counts_match_perfect_code_at_radius_one_and_two():
    assert [len(offsets) for offsets in anchor_offsets(1)] == [1] * 32
    assert [len(offsets) for offsets in anchor_offsets(2)] == [1] + [16] * 31


@pytest.mark.parametrize("max_distance, tile", [(3, 2048), (3, 16), (4, 2048)])
def test_groups_match_reference_for_chains_and_dense_clusters(
    spark, max_distance, tile
):
    rng, values = random.Random(tile + max_distance), []

    def flip_random_bits(value: int, max_bits: int) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bits))
        )

    for _ in range(30):
        values.append(rng.getrandbits(64))
        for _ in range(20):
            values.append(flip_random_bits(values[-1], max_distance + 1))
    values += [flip_random_bits(values[0], 4) for _ in range(300)]
    fingerprints = pa.table(
        {
            "doc_id": range(len(values)),
            "fingerprint": np.array(values, np.uint64).view(np.int64),
        }
    )
    grouped_df = group_fingerprints(
        spark.createDataFrame(fingerprints), max_distance, tile
    ).drop("fingerprint")
    assert_same_rows(
        grouped_df, reference_groups(dict(enumerate(values)), max_distance).items()
    )


def test_connected_components_merge_across_partitions(spark):
    chain_and_star_df = spark.range(1, 600).selectExpr(
        "if(id < 300, id - 1, -1) AS left", "id AS right"
    )
    labels = label_components(chain_and_star_df, links_per_task=100).toPandas()
    assert sorted(map(sorted, labels.groupby("component").node.agg(list))) == [
        [-1, *range(300, 600)],
        [*range(300)],
    ]


@pytest.mark.parametrize("tables", ["odd_corpus", "sample"])
def test_fingerprints_and_groups_match_reference(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table(tables_dir, "documents").to_pylist()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_groups(fingerprints, 3).items()
    ]
    assert_same_rows(queries.near_duplicates(spark, tables_dir), expected)


def test_deduplication_keeps_one_document_per_group(spark):
    long_text = generate_text(1, 200_000)
    expected = [(1, long_text + " and more"), (3, None), (5, "twice"), (None, "no id")]
    input_df = make_dataframe(
        spark, "documents", [*expected, (2, long_text.upper()), (4, " "), (5, "twice")]
    )
    assert_same_rows(
        drop_near_duplicates(input_df), make_dataframe(spark, "documents", expected)
    )
