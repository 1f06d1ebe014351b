"""Move accuracy metrics computed from the engine evaluations and clock times of consistent games.

Centipawn loss compares a move's evaluation with the previous ply's and is null if either is missing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.annotations import MATE_SCORE
from plyworks.functions.quality import BLUNDER_CP, clamp_eval, is_blunder, eval_for_side
from plyworks.functions.results import is_win
from plyworks.operators.games import (
    CLOCK_BEFORE,
    EVAL_BEFORE,
    HAS_EVAL,
    IS_REPLAYED,
    explode_moves,
    collect_move_lists,
    move_loss,
    move_think_time,
    position,
    join_game_columns,
)
from plyworks.operators.metrics import tricky_positions
from plyworks.operators.skew import lower_median
from plyworks.runtime.workspace import materialize
from plyworks.schemas import GAME_KEY

CLOCK_BUCKET_BOUNDS_S = (0, 10, 30, 60, 180, 600)
BALANCED_EVAL_CP = 100
MAX_MATE_DISTANCE = 1000
TRAP_PLIES = 20


def move_quality(plies: DataFrame, blunder_cp: int = BLUNDER_CP) -> DataFrame:
    """Return the centipawn loss, blunder flag and think time of every move. Unknown values are null."""
    move_lists = collect_move_lists(plies, "side", "eval_cp", "clock_ms")
    return explode_moves(
        move_lists, eval_before=EVAL_BEFORE, clock_before=CLOCK_BEFORE
    ).select(
        "corpus_id",
        "game_id",
        "ply",
        "side",
        move_loss().alias("cp_loss"),
        is_blunder(move_loss(), blunder_cp).alias("is_blunder"),
        move_think_time().alias("think_ms"),
    )


def explode_moves_with_loss(
    move_lists: DataFrame, **offset_columns: tuple[str, int]
) -> DataFrame:
    """Explode move lists into one row per move with a known ``loss``. Requires the ``side`` and ``eval_cp`` fields."""
    moves = explode_moves(move_lists, eval_before=EVAL_BEFORE, **offset_columns)
    return moves.filter("eval_cp IS NOT NULL AND eval_before IS NOT NULL").withColumn(
        "loss", move_loss()
    )


def game_accuracy(plies: DataFrame, blunder_cp: int = BLUNDER_CP) -> DataFrame:
    """Compute mean and worst loss per game and side. Evaluations are clamped so mate scores don't skew the mean."""
    move_lists = collect_move_lists(
        plies, "side", clamp_eval(F.col("eval_cp")).alias("eval_cp"), where=HAS_EVAL
    )
    return (
        explode_moves_with_loss(move_lists)
        .groupBy(*GAME_KEY, "side")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("avg(loss) AS avg_loss"),
            F.expr(f"count_if(loss >= {blunder_cp}) AS blunders"),
            F.expr("int(max(loss)) AS worst_loss"),
            F.expr("max_by(ply, shiftleft(loss, 32) - ply) AS worst_ply"),
        )
        .selectExpr("corpus_id", "* EXCEPT (corpus_id)")
    )


def blunders_by_clock(
    games: DataFrame, plies: DataFrame, blunder_cp: int = BLUNDER_CP
) -> DataFrame:
    """Compute the blunder rate by time control, rating band and the player's remaining clock time."""
    move_lists = join_game_columns(
        collect_move_lists(plies, "side", "eval_cp", "clock_ms"),
        games,
        "time_control",
        "rating_band",
    )
    bucket_cases = " ".join(
        f"WHEN clock_before >= {1000 * bound_s} THEN {bound_s}"
        for bound_s in reversed(CLOCK_BUCKET_BOUNDS_S)
    )
    per_game = (
        explode_moves_with_loss(move_lists, clock_before=CLOCK_BEFORE)
        .filter("clock_before IS NOT NULL")
        .groupBy(
            *GAME_KEY,
            "time_control",
            "rating_band",
            F.expr(f"CASE {bucket_cases} ELSE 0 END AS clock_from_s"),
        )
        .agg(
            F.expr("count(*) AS moves"),
            F.expr(f"count_if(loss >= {blunder_cp}) AS blunders"),
        )
    )
    return per_game.groupBy("time_control", "rating_band", "clock_from_s").agg(
        F.expr("sum(moves) AS moves"),
        F.expr("sum(blunders) AS blunders"),
        F.expr("sum(blunders) / sum(moves) AS blunder_rate"),
        F.expr("count(*) AS game_count"),
    )


def missed_mates(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Find moves that miss a forced mate, and whether that side still won. Moves that only delay mate are excluded."""
    move_lists = join_game_columns(
        collect_move_lists(
            plies, "side", "san", "fen_before", "eval_cp", where=HAS_EVAL
        ),
        games,
        "result",
    )
    side = F.col("side")
    min_mate_score = MATE_SCORE - MAX_MATE_DISTANCE
    moves = explode_moves(move_lists, eval_before=EVAL_BEFORE).withColumns(
        {
            "view_before": eval_for_side(side, F.col("eval_before")),
            "view_after_cp": eval_for_side(side, F.col("eval_cp")),
        }
    )
    missed = moves.filter(
        f"view_before BETWEEN {min_mate_score} AND {MATE_SCORE} AND view_after_cp < {min_mate_score}"
    )
    return missed.select(
        *["corpus_id", "game_id", "ply", "side", "san", "fen_before"],
        F.expr(f"int({MATE_SCORE} - view_before) AS mate_in"),
        "view_after_cp",
        is_win(F.col("result"), side == "white").alias("still_won"),
    )


def opening_traps(
    plies: DataFrame,
    max_ply: int = TRAP_PLIES,
    min_blunders: int = 2,
    blunder_cp: int = BLUNDER_CP,
) -> DataFrame:
    """Find opening moves that were blunders in at least ``min_blunders`` games, with a blunder rate of 50% or more."""
    move_lists = collect_move_lists(
        plies,
        "side",
        "san",
        "eval_cp",
        position(),
        where=f"{HAS_EVAL} AND ply <= {max_ply}",
    )
    per_game = (
        explode_moves_with_loss(move_lists)
        .filter("normalized_fen IS NOT NULL")
        .groupBy(*GAME_KEY, "normalized_fen", "san")
        .agg(F.expr("min_by(loss, ply) AS loss"))
    )
    move_stats = per_game.groupBy("normalized_fen", "san").agg(
        F.expr("count(*) AS game_count"),
        F.expr(f"count_if(loss >= {blunder_cp}) AS blunder_count"),
        F.expr("avg(loss) AS avg_loss"),
    )
    return move_stats.filter(
        f"blunder_count >= {min_blunders} AND 2 * blunder_count >= game_count"
    )


def tactic_puzzles(
    plies: DataFrame, balanced_cp: int = BALANCED_EVAL_CP, winning_cp: int = BLUNDER_CP
) -> DataFrame:
    """Find positions just after a losing move in a balanced game, with the reply that kept the winning advantage."""
    move_lists = collect_move_lists(
        plies, "side", "san", "fen_before", "eval_cp", where=HAS_EVAL
    )
    eval_before, eval_after = (
        eval_for_side(F.col("side"), F.col(name)) for name in ("eval_before", "eval_cp")
    )
    return (
        explode_moves(move_lists, eval_before=EVAL_BEFORE, eval_earlier=("eval_cp", -2))
        .filter(
            f"{IS_REPLAYED} AND eval_earlier BETWEEN -{balanced_cp} AND {balanced_cp}"
        )
        .filter((eval_before >= winning_cp) & (eval_after >= winning_cp))
        .groupBy(*GAME_KEY, position(), "san")
        .agg(F.max(eval_after).alias("view_cp"))
        .groupBy("normalized_fen", "san")
        .agg(F.expr("count(*) AS game_count"), F.expr("max(view_cp) AS best_view_cp"))
    )


def trickiest_positions(
    plies: DataFrame, top_n: int = 20, min_support: int = 2
) -> DataFrame:
    """Return each corpus's ``top_n`` positions by average loss, among those with at least the median think time."""
    positions = materialize(tricky_positions(plies, min_support))
    medians = lower_median(positions, ["corpus_id"], "avg_think_time_ms")
    rank_window = "PARTITION BY corpus_id ORDER BY avg_centipawn_loss DESC, avg_think_time_ms DESC, normalized_fen"
    return (
        positions.join(medians, "corpus_id")
        .filter("avg_think_time_ms >= median")
        .selectExpr(
            "corpus_id",
            f"row_number() OVER ({rank_window}) AS place",
            "* EXCEPT (corpus_id, median)",
        )
        .filter(f"place <= {top_n}")
    )
