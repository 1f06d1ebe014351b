"""Board replay for games that are already stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.board import replay_moves
from plyworks.operators.games import collect_move_lists
from plyworks.schemas import GAME_KEY, PLIES


def backfill_positions(plies: DataFrame) -> DataFrame:
    """Return the plies of complete games that were never replayed, with ``uci`` and ``fen_before`` backfilled.

    A game is complete if it is valid and has exactly the plies 1 to n. For rows that already have a position,
    only the game keys are shuffled.
    """
    replayed_game_keys = (
        plies.filter("fen_before IS NOT NULL").select(*GAME_KEY).distinct()
    )
    move_lists = collect_move_lists(
        plies.filter("fen_before IS NULL"), "side", "san", "eval_cp", "clock_ms"
    )
    pending_games = move_lists.filter("moves.ply = sequence(1, size(moves))").join(
        replayed_game_keys, GAME_KEY, "left_anti"
    )
    return (
        pending_games.withColumn("steps", replay_moves(F.col("moves.san")))
        .selectExpr(*GAME_KEY, "inline(arrays_zip(moves, steps))")
        .select(*GAME_KEY, "moves.*", "steps.*")
        .select(PLIES.names)
    )
