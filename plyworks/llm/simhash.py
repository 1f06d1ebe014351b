"""Near-duplicate detection with SimHash and an anchor-based similarity join (Afrati et al., ICDE 2012).

Anchors are the codewords of a covering code, so every bit string lies within the covering radius of some anchor.
If each bit string is replicated to all anchors within that radius plus the distance threshold, any two within the
threshold are co-located at the nearest anchor of either.

On all 64 bits, a code with enough anchors would replicate each fingerprint thousands of times. But fingerprints
that differ in d bits differ in at most d // 2 on one of their halves, so each half is covered separately by the
perfect Hamming code of length 31. That gives 2 x 2^26 anchors of radius 1, and 31 replicas for d = 3.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.llm.components import (
    EDGES_PER_TASK,
    label_components,
    find_representatives,
)
from plyworks.llm.joins import look_up
from plyworks.llm.words import select_id_and_text
from plyworks.runtime.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_FINGERPRINTS = 2048

_HASH_SEED = 42
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_SAMPLES_PER_TILE = 32
_RESIDENTS_PER_BATCH = 128


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a long: the bits that are set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words is
    treated as one shingle; a null or blank text has the fingerprint 0.
    """

    def hash_text(content: bytes | None) -> int:
        words = (content or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter((hash_text(content.as_py()) for content in texts), np.int64)
        )

    return F.arrow_udf(hash_batch, "long")(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest
    non-null id in the connected component, or null if there is none. Texts are not truncated; null and blank ones
    form a group like any other. Duplicate input rows give duplicate output rows. Other columns are ignored.
    """
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    return group_fingerprints(
        materialize(select_id_and_text(documents).select("doc_id", fingerprint_col)),
        max_distance,
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_fingerprints: int = TILE_FINGERPRINTS,
) -> DataFrame:
    """Add ``component_id`` to materialized (``doc_id``, ``fingerprint``) rows, comparing only distinct fingerprints."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
        )
    )
    labels = label_components(
        _build_edges(distinct.select("fingerprint"), max_distance, tile_fingerprints)
    )
    labelled = distinct.join(
        labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = labelled.filter("n > 1 OR component IS NOT NULL")
    duplicates = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    with_component_id = look_up(
        duplicates, component_ids, F.col("fingerprint"), component=F.col("component")
    )
    groups = with_component_id.select("row.fingerprint", "match.component_id")
    joined = look_up(
        fingerprints, groups, F.col("doc_id"), fingerprint=F.col("fingerprint")
    )
    return joined.select(
        "row.*", F.coalesce("match.component_id", "row.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("any(doc_id = component_id) AS stays"), F.count("*").alias("n")
    )
    flagged = look_up(
        documents, id_stats.filter("NOT stays OR n > 1"), doc_id=F.col("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("match.doc_id").orderBy("row.text", F.to_json("row"))
    )
    deduplicated = (
        flagged.filter("match.stays").withColumn("turn", row_number).filter("turn = 1")
    )
    return (
        flagged.filter("match IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def anchor_offsets(radius: int) -> list[list[int]]:
    """For each syndrome, return the XOR masks that map a word to the codewords within ``radius`` bits, nearest first.

    In a Hamming code the syndrome of a word is the XOR of the 1-based positions of its set bits.
    """
    offsets: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for distance in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), distance):
            offsets[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return offsets


def _assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to all anchors in range, plus a ``resident`` row for each half's nearest anchor."""
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    syndrome = " + ".join(
        f"(bit_count(word & {mask}) & 1) * {2**check}"
        for check, mask in enumerate(parity_masks)
    )
    offsets = anchor_offsets(_COVERING_RADIUS + max_distance // 2)
    offsets_sql = ", ".join(
        f"array({row[0]}, {', '.join(map(str, row))})" for row in offsets
    )
    return (
        fingerprints.selectExpr("fingerprint", "explode(array(0, 1)) AS half")
        .selectExpr(
            "*",
            f"int(shiftright(fingerprint, 32 * half) & {2**_CODE_BITS - 1}) AS word",
        )
        .selectExpr(
            "*", f"posexplode(array({offsets_sql})[{syndrome}]) AS (turn, flips)"
        )
        .selectExpr(
            "fingerprint",
            f"word ^ flips | shiftleft(half, {_CODE_BITS}) AS anchor",
            "turn = 0 AS resident",
        )
    )


def _build_edges(
    fingerprints: DataFrame, max_distance: int, tile_fingerprints: int
) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connected components as all pairs within ``max_distance``.

    A skewed anchor is split into a grid of tiles, with ``resident`` fingerprints salted by row and the replicas
    (``visitors``) by column, so that each of its pairs is still compared once. The grid size is estimated from a
    sample and doesn't affect the components.
    """
    sample_step = max(1, tile_fingerprints // _SAMPLES_PER_TILE)
    sample = _assign_anchors(
        fingerprints.filter(F.pmod(F.hash("fingerprint"), sample_step) == 0),
        max_distance,
    ).filter("NOT resident")
    grid_sizes = sample.groupBy("anchor").agg(
        F.ceil(F.count("*") * sample_step / tile_fingerprints).alias("side")
    )
    assignments = _assign_anchors(fingerprints, max_distance)
    salted = (
        look_up(
            assignments,
            grid_sizes.filter("side > 1"),
            F.col("fingerprint"),
            anchor=F.col("anchor"),
        )
        .selectExpr("row.*", "nvl(match.side, 1) AS side")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), side) AS own",
            "explode(sequence(0, side - 1)) AS other",
        )
        .selectExpr(
            "anchor",
            "if(resident, own * side + other, other * side + own) AS tile",
            "resident",
            "fingerprint",
        )
    )
    queries = F.expr("collect_list(fingerprint) FILTER (WHERE resident) AS residents")
    candidates = F.expr(
        "collect_list(fingerprint) FILTER (WHERE NOT resident) AS visitors"
    )
    tiles = (
        salted.repartition("anchor", "tile")
        .groupBy("anchor", "tile")
        .agg(queries, candidates)
    )
    tiles_with_pairs = tiles.filter(
        "size(residents) > 0 AND (size(visitors) > 1 OR visitors != residents)"
    )
    compare = partial(_compare_tiles, max_distance=max_distance)
    return (
        tiles_with_pairs.select("residents", "visitors")
        .mapInArrow(compare, "left long, right long")
        .distinct()
    )


def _find_close_pairs(
    tiles: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in tiles:
        for query_list, candidate_list in zip(batch["residents"], batch["visitors"]):
            queries = query_list.values.to_numpy()
            candidates = candidate_list.values.to_numpy()
            for start in range(0, len(queries), _RESIDENTS_PER_BATCH):
                chunk = queries[start : start + _RESIDENTS_PER_BATCH, None]
                distances = np.bitwise_count((chunk ^ candidates).view(np.uint64))
                rows, columns = np.nonzero(
                    (distances <= max_distance) & (chunk < candidates)
                )
                if len(rows):
                    yield np.stack([chunk[rows, 0], candidates[columns]])


def _compare_tiles(
    tiles: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find close pairs and reduce each buffer of them to at most one edge per fingerprint before the shuffle."""

    def build_star_edges(pairs: list[np.ndarray]) -> pa.RecordBatch:
        nodes, roots, _ = find_representatives(*np.concatenate(pairs, axis=1))
        return pa.record_batch(
            {"left": nodes[nodes != roots], "right": roots[nodes != roots]}
        )

    pending, count = [], 0
    for pairs in _find_close_pairs(tiles, max_distance):
        pending.append(pairs)
        count += pairs.shape[1]
        if count >= EDGES_PER_TASK:
            yield build_star_edges(pending)
            pending, count = [], 0
    if pending:
        yield build_star_edges(pending)
