"""Approximate aggregations using mergeable sketches: each task shuffles a few kilobytes instead of raw positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.fen import BOOK_PLIES, in_book
from plyworks.operators.games import (
    CLOCK_BEFORE,
    HAS_CLOCK,
    IS_REPLAYED,
    explode_moves,
    collect_move_lists,
    move_think_time,
    position,
    join_game_columns,
)
from plyworks.runtime.workspace import materialize

# Sketch sizes. Each keeps the error near or below one percent.
_HLL_BITS = 14
_THETA_BITS = 13
_QUANTILE_ACCURACY = 1000

# Number of groups in the first merge stage, so that no single task has to merge the sketches of all tasks.
_MERGE_GROUPS = 256


def _select_positions(plies: DataFrame) -> DataFrame:
    return plies.filter(IS_REPLAYED).select("corpus_id", position())


def approx_distinct_positions(plies: DataFrame) -> DataFrame:
    """Estimate the number of distinct positions per corpus, plus a grand total row with a null ``corpus_id``."""
    sketches = (
        _select_positions(plies)
        .groupBy("corpus_id")
        .agg(
            F.expr("count(*) AS ply_rows"),
            F.expr(f"hll_sketch_agg(xxhash64(normalized_fen), {_HLL_BITS}) AS sketch"),
        )
    )
    return sketches.rollup("corpus_id").agg(
        F.expr("sum(ply_rows) AS ply_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_positions"),
    )


def approx_corpus_overlap(plies: DataFrame, book_plies: int = BOOK_PLIES) -> DataFrame:
    """Estimate the Jaccard similarity of book positions for every pair of corpora.

    A single scan builds one theta sketch per corpus; all pairwise similarities are computed from those sketches.
    """
    positions_by_corpus = _select_positions(
        plies.filter(in_book(F.col("ply"), book_plies))
    ).groupBy("corpus_id")
    sketches = materialize(
        positions_by_corpus.agg(
            F.expr(
                f"theta_sketch_agg(xxhash64(normalized_fen), {_THETA_BITS}) AS sketch"
            )
        )
    )
    pairs = sketches.toDF("corpus_a", "a").join(
        sketches.toDF("corpus_b", "b"), F.expr("corpus_a < corpus_b")
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(a, b))"
    union_size = f"theta_sketch_estimate(theta_union(a, b, {_THETA_BITS + 1}))"
    return pairs.selectExpr(
        "corpus_a",
        "corpus_b",
        f"least({intersection_size} / {union_size}, 1D) AS overlap",
    )


def approx_top_positions(plies: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all positions that make up at least ``min_share`` of replayed plies, and none below half that share.

    The frequent-items sketch is sized to keep the frequency error below a quarter of ``min_share``.
    """
    max_items_tracked = int(11 / min_share)
    top_k = int(2 / min_share)
    partial_sketches = (
        _select_positions(plies)
        .groupBy(F.expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(
                f"approx_top_k_accumulate(normalized_fen, {max_items_tracked}) AS sketch"
            ),
        )
    )
    # Group by a constant, because a global aggregate would try to merge zero sketches on empty input.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr("sum(rows) AS total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    return (
        merged.selectExpr(
            "total_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(f"count >= {0.75 * min_share}D * total_rows")
        .selectExpr("item AS normalized_fen", "count AS estimated_rows", "total_rows")
    )


def approx_think_time_quantiles(
    games: DataFrame, plies: DataFrame, book_plies: int = BOOK_PLIES
) -> DataFrame:
    """Estimate p50, p90 and p99 think time in valid games, by time control and stage (book or later)."""
    move_lists = join_game_columns(
        collect_move_lists(plies, "clock_ms", where=HAS_CLOCK), games, "time_control"
    )
    stage = (
        F.when(in_book(F.col("ply"), book_plies), "book")
        .otherwise("later")
        .alias("stage")
    )
    quantiles = F.percentile_approx(
        move_think_time(), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    ).alias("times")
    return (
        explode_moves(move_lists, clock_before=CLOCK_BEFORE)
        .filter("clock_before IS NOT NULL")
        .groupBy("time_control", stage)
        .agg(F.expr("count(*) AS moves"), quantiles)
        .selectExpr(
            "* EXCEPT (times)",
            "times[0] AS p50_ms",
            "times[1] AS p90_ms",
            "times[2] AS p99_ms",
        )
    )
