"""Detect exact duplicate games stored under different ids, and near-duplicates such as truncated copies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.arrays import prevent_inlining
from plyworks.functions.fen import BOOK_PLIES
from plyworks.operators.games import IS_REPLAYED, collect_move_lists, position
from plyworks.operators.skew import (
    TILE_MEMBERS,
    expand_group_pairs,
    lookup_join,
    salted_join,
)
from plyworks.runtime.session import get_shuffle_partitions, choose_partition_count
from plyworks.runtime.workspace import materialize
from plyworks.schemas import GAME_KEY

# Shorter games can be identical by chance.
MIN_PLIES = 20

# Floating-point tolerance on the pruning bounds, so rounding never prunes a pair exactly at the threshold.
_EPSILON = 1e-9


def duplicate_games(plies: DataFrame, min_plies: int = MIN_PLIES) -> DataFrame:
    """Find consistent games with identical moves, each with its duplicate group's smallest game key and size.

    Games are matched on a SHA-256 digest of their moves to avoid shuffling the moves a second time.
    """
    game_digests = materialize(
        collect_move_lists(plies, "san")
        .filter(f"size(moves) >= {min_plies}")
        .selectExpr(
            *GAME_KEY,
            "size(moves) AS plies",
            "unhex(sha2(to_json(moves.san), 256)) AS digest",
        )
    )
    duplicate_groups = (
        game_digests.groupBy("digest")
        .agg(
            F.expr("min(struct(corpus_id, game_id)) AS first"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies >= 2")
        .selectExpr(
            "digest",
            "first.corpus_id AS first_corpus_id",
            "first.game_id AS first_game_id",
            "copies",
        )
    )
    return salted_join(
        game_digests, duplicate_groups, ["digest"], spread_by=GAME_KEY
    ).select(
        "corpus_id", "game_id", "first_corpus_id", "first_game_id", "copies", "plies"
    )


def similar_games(
    plies: DataFrame,
    threshold: float = 0.6,
    book_plies: int = BOOK_PLIES,
    min_positions: int = MIN_PLIES,
) -> DataFrame:
    """Find pairs of consistent games whose post-book positions have a Jaccard similarity of at least ``threshold``.

    Games with identical position sets are grouped and compared once. Only matching groups are expanded into
    game pairs. The result is exact, with no false negatives.
    """
    position_sets = materialize(_build_position_sets(plies, book_plies, min_positions))
    groups = materialize(
        position_sets.groupBy("group").agg(
            F.expr("first(ids) AS ids"), F.expr("count(*) AS copies")
        )
    )
    identical_pairs = groups.filter("copies >= 2").selectExpr(
        "group AS group_a",
        "copies AS copies_a",
        "group AS group_b",
        "copies AS copies_b",
        "1D AS similarity",
    )
    members = position_sets.select("group", "member").join(
        groups.select("group", "copies"), "group"
    )
    pairs = expand_group_pairs(
        _find_similar_sets(groups, threshold).unionByName(identical_pairs), members
    )
    return (
        pairs.filter("group_a != group_b OR member_a < member_b")
        .selectExpr(
            "least(member_a, member_b) AS a",
            "greatest(member_a, member_b) AS b",
            "similarity",
        )
        .select("a.*", "b.*", "similarity")
        .toDF("corpus_a", "game_a", "corpus_b", "game_b", "similarity")
    )


def _build_position_sets(
    plies: DataFrame, book_plies: int, min_positions: int
) -> DataFrame:
    """Return each game's key (``member``), distinct position hashes (``ids``) and their digest (``group``)."""
    move_lists = collect_move_lists(
        plies,
        F.xxhash64(position()).alias("id"),
        where=f"{IS_REPLAYED} AND ply > {book_plies}",
    )
    return (
        move_lists.selectExpr(
            "struct(corpus_id, game_id) AS member",
            "sort_array(array_distinct(moves.id)) AS ids",
        )
        .filter(f"size(ids) >= {min_positions}")
        .selectExpr("*", "unhex(sha2(string(ids), 256)) AS group")
    )


def _find_similar_sets(groups: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of distinct sets that meet ``threshold``, with their exact Jaccard similarity."""
    pruned_sets = materialize(_prune_position_sets(groups, threshold))
    pairs = _generate_candidate_pairs(pruned_sets, threshold)
    for suffix in "ab":
        aliased_sets = pruned_sets.selectExpr(
            f"group AS group_{suffix}",
            f"copies AS copies_{suffix}",
            f"shared.id AS ids_{suffix}",
        )
        pairs = pairs.join(aliased_sets, f"group_{suffix}")
    return (
        pairs.withColumn(
            "common", prevent_inlining(F.expr("size(array_intersect(ids_a, ids_b))"))
        )
        .selectExpr(
            "group_a",
            "copies_a",
            "group_b",
            "copies_b",
            "common / (size_a + size_b - common) AS similarity",
        )
        .filter(f"similarity >= {threshold}D")
    )


def _prune_position_sets(groups: DataFrame, threshold: float) -> DataFrame:
    """Keep the sets with enough shared positions to reach ``threshold``, listing those positions rarest first.

    Most late-game positions are unique, so most games are pruned here. Positions that occur in exactly the same
    sets, such as those along a shared move sequence, get the same ``stretch`` signature.
    """
    occurrences = groups.selectExpr("*", "size(ids) AS size").selectExpr(
        "group", "copies", "size", "explode(ids) AS id"
    )
    position_stats = occurrences.groupBy("id").agg(
        F.expr("count(*) AS sets"), F.expr("bit_xor(xxhash64(group)) AS stretch")
    )
    return (
        lookup_join(occurrences, position_stats.filter("sets >= 2"), ["id"])
        .groupBy("group", "copies", "size")
        .agg(F.expr("sort_array(collect_list(struct(sets, stretch, id))) AS shared"))
        .filter(f"size(shared) >= {threshold}D * size - {_EPSILON}")
    )


def _generate_candidate_pairs(position_sets: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs, smaller set first, using prefix filtering (Xiao et al., WWW 2008).

    With each set sorted rarest position first, two similar sets must have overlapping prefixes, so frequent
    positions are rarely used as join keys. When one is, its sets are split into tiles to limit skew.
    """
    num_tiles_expr = f"least(ceil(sets / {TILE_MEMBERS}), {get_shuffle_partitions(position_sets.sparkSession)})"

    def explode_prefixes(suffix: str, min_overlap: float, tile_expr: str) -> DataFrame:
        """Return each set's prefix signatures. Any set covering a ``min_overlap`` fraction of it must share one."""
        prefix_length_expr = (
            f"greatest(size(shared) - ceil({min_overlap}D * size - {_EPSILON}) + 1, 0)"
        )
        signatures = (
            position_sets.selectExpr(
                "group", "size", f"inline(slice(shared, 1, {prefix_length_expr}))"
            )
            .drop("id")
            .distinct()
        )
        tiled = signatures.selectExpr(
            f"group AS group_{suffix}",
            f"size AS size_{suffix}",
            "stretch",
            f"{tile_expr} AS tile",
        )
        return tiled.repartition(
            choose_partition_count(position_sets), "stretch", "tile"
        )

    smaller_set_prefixes = explode_prefixes(
        "a", 2 * threshold / (1 + threshold), f"pmod(xxhash64(group), {num_tiles_expr})"
    )
    larger_set_prefixes = explode_prefixes(
        "b", threshold, f"explode(sequence(0L, {num_tiles_expr} - 1))"
    )
    return (
        smaller_set_prefixes.join(larger_set_prefixes, ["stretch", "tile"])
        .filter("size_a < size_b OR size_a = size_b AND group_a < group_b")
        .filter(f"size_a >= {threshold}D * size_b - {_EPSILON}")
        .drop("stretch", "tile")
        .distinct()
    )
