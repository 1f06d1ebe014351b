"""Statistics on positions shared by valid games across all corpora, and on the moves played from them."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.arrays import first_occurrence_mask
from plyworks.functions.classes import is_calendar_month, month_index
from plyworks.functions.fen import BOOK_PLIES
from plyworks.functions.results import count_results, result_rates, sum_results
from plyworks.operators.games import (
    IS_REPLAYED,
    explode_moves,
    keep_first_visits,
    collect_move_lists,
    position,
    join_game_columns,
)
from plyworks.operators.skew import salted_join
from plyworks.schemas import GAME_KEY

REPETITIONS = 3


def middlegame_positions(
    games: DataFrame, plies: DataFrame, book_plies: int = BOOK_PLIES, min_reach: int = 2
) -> DataFrame:
    """Compute result rates for positions beyond the opening book that at least ``min_reach`` games reach."""
    move_lists = join_game_columns(
        collect_move_lists(
            plies, position(), where=f"{IS_REPLAYED} AND ply > {book_plies}"
        ),
        games,
        "result",
    )
    per_corpus = (
        explode_moves(keep_first_visits(move_lists))
        .groupBy("normalized_fen", "corpus_id")
        .agg(F.expr("min(ply) AS first_ply"), *count_results("reach_count"))
    )
    totals = per_corpus.groupBy("normalized_fen").agg(
        F.expr("count(*) AS corpus_count"),
        F.expr("min(first_ply) AS first_ply"),
        *sum_results("reach_count"),
    )
    return totals.filter(f"reach_count >= {min_reach}").select(
        "normalized_fen",
        "reach_count",
        "corpus_count",
        "first_ply",
        *result_rates("reach_count"),
    )


def get_replayed_moves(
    games: DataFrame,
    plies: DataFrame,
    *game_columns: str,
    **offset_columns: tuple[str, int],
) -> DataFrame:
    """Return one row per replayed move of a valid game, with ``normalized_fen``, ``san`` and ``game_columns``.

    ``first_visit`` flags the first occurrence of a position in a game, and ``first_play`` the first occurrence
    of a (position, move) pair. Counting these flags gives game counts without a distinct aggregation.
    """
    move_lists = join_game_columns(
        collect_move_lists(plies, position(), "san", where=IS_REPLAYED),
        games,
        *game_columns,
    )
    return explode_moves(
        move_lists.withColumns(_first_occurrence_flags()),
        *_first_occurrence_flags(),
        **offset_columns,
    )


@cache
def _first_occurrence_flags() -> dict[str, Column]:
    position_move_keys = F.expr(
        r"transform(moves, move -> move.normalized_fen || '\n' || move.san)"
    )
    return {
        "first_visit": first_occurrence_mask(F.col("moves.normalized_fen")),
        "first_play": first_occurrence_mask(position_move_keys),
    }


def opening_explorer(
    games: DataFrame, plies: DataFrame, min_reach: int = 2
) -> DataFrame:
    """Rank moves by popularity, with result rates, for every position that at least ``min_reach`` games reach."""
    move_stats = (
        get_replayed_moves(games, plies, "result")
        .filter("first_play")
        .groupBy("normalized_fen", "san")
        .agg(F.expr("count_if(first_visit) AS arrivals"), *count_results("game_count"))
    )
    rank_window = "PARTITION BY normalized_fen ORDER BY game_count DESC, san"
    unbounded_window = (
        f"{rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    ranked = move_stats.selectExpr(
        "*",
        f"sum(arrivals) OVER ({unbounded_window}) AS reach_count",
        f"game_count / sum(game_count) OVER ({unbounded_window}) AS share",
        f"row_number() OVER ({rank_window}) AS popularity",
    )
    return ranked.filter(f"reach_count >= {min_reach}").select(
        "normalized_fen",
        "san",
        "game_count",
        "share",
        *result_rates("game_count"),
        "popularity",
    )


def opening_novelties(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Find each game's first move that was not played from the same position in any earlier calendar month.

    ``earlier_games`` counts the games that reached the position in earlier months. A position's history is
    computed from counts per month and move, so its size doesn't depend on how many games reach the position.
    The join back to the moves is salted by game to avoid skew on popular moves.
    """
    moves = get_replayed_moves(games, plies, "year_month").filter(
        is_calendar_month(F.col("year_month"))
    )
    join_keys = ["normalized_fen", "san", "year_month"]
    monthly_counts = moves.groupBy(*join_keys).agg(
        F.expr("count_if(first_visit) AS arrivals")
    )
    prior_months_window = "PARTITION BY normalized_fen ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    history = monthly_counts.withColumn(
        "month", month_index(F.col("year_month"))
    ).selectExpr(
        *join_keys,
        f"sum(arrivals) OVER ({prior_months_window}) AS earlier_games",
        "month > min(month) OVER (PARTITION BY normalized_fen, san) AS known",
    )
    moves_with_history = salted_join(
        moves, history.filter("earlier_games > 0"), join_keys, GAME_KEY, "left"
    )
    first_novelty = F.expr(
        "min(struct(ply, san, normalized_fen, coalesce(earlier_games, 0) AS earlier_games)) AS novelty"
    )
    return (
        moves_with_history.filter("known IS NOT TRUE")
        .groupBy(*GAME_KEY, "year_month")
        .agg(first_novelty)
        .select("corpus_id", "game_id", "year_month", "novelty.*")
    )


def position_top_games(
    games: DataFrame, plies: DataFrame, top_n: int = 5, min_reach: int = 2
) -> DataFrame:
    """Return the ``top_n`` highest-rated games for every position that at least ``min_reach`` rated games reach.

    Spark also applies the rank limit before the shuffle, so even the start position shuffles only ``top_n``
    rows per task.
    """
    move_lists = join_game_columns(
        collect_move_lists(plies, position(), where=IS_REPLAYED),
        games,
        "result",
        "white_elo",
        "black_elo",
    )
    rated_games = move_lists.withColumn(
        "elo_sum", F.expr("bigint(white_elo) + black_elo")
    ).filter("elo_sum IS NOT NULL")
    visits = explode_moves(keep_first_visits(rated_games))
    reach_counts = visits.groupBy("normalized_fen").agg(
        F.expr("count(*) AS reach_count")
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY normalized_fen ORDER BY elo_sum DESC, corpus_id, game_id)"
    )
    top_games = visits.withColumn("place", rank).filter(f"place <= {top_n}")
    return top_games.join(
        reach_counts.filter(f"reach_count >= {min_reach}"), "normalized_fen"
    ).selectExpr(
        "normalized_fen",
        "place",
        "corpus_id",
        "game_id",
        "elo_sum",
        "ply AS first_ply",
        "result",
        "reach_count",
    )


def repeated_positions(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Find each game's first threefold repetition, if any, and the number of plies played after it."""
    move_lists = join_game_columns(
        collect_move_lists(plies, position()), games, "result"
    )
    candidate_games = move_lists.filter(
        f"size(moves) - size(array_distinct(moves.normalized_fen)) >= {REPETITIONS - 1}"
    )
    repetitions = (
        explode_moves(
            candidate_games.selectExpr("*", "array_max(moves.ply) AS last_ply")
        )
        .filter("normalized_fen IS NOT NULL")
        .groupBy(*GAME_KEY, "result", "last_ply", "normalized_fen")
        .agg(F.expr("sort_array(collect_list(ply)) AS plies"))
        .filter(f"size(plies) >= {REPETITIONS}")
    )
    first_repetition = f"min(struct(plies[{REPETITIONS - 1}] AS third_ply, normalized_fen, bigint(size(plies)) AS occurrences))"
    return (
        repetitions.groupBy(*GAME_KEY, "result", "last_ply")
        .agg(F.expr(f"{first_repetition} AS first"))
        .selectExpr(
            "corpus_id",
            "game_id",
            "first.*",
            "bigint(last_ply) - first.third_ply AS plies_after",
            "result",
        )
    )
