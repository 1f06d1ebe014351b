"""Endgame scores, transitions and outcome probabilities, computed over games without conflicting rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.results import (
    BLACK_WIN,
    DRAW,
    FINISHED_RESULTS,
    WHITE_WIN,
    score,
)
from plyworks.operators.games import (
    explode_moves,
    collect_move_lists,
    join_game_columns,
)
from plyworks.operators.material import board, in_endgame, with_material
from plyworks.runtime.workspace import IterationState
from plyworks.schemas import GAME_KEY

# The Markov chain has converged once no transition to a non-absorbing state exceeds this probability.
_CONVERGENCE_TOLERANCE = 1e-15


def _collect_endgame_moves(plies: DataFrame) -> DataFrame:
    return collect_move_lists(plies, board(), where=in_endgame())


def _collapse_state_runs(plies: DataFrame, state_col: str) -> DataFrame:
    """Return the last ply of each run of equal ``state_col`` values per game, with its ``length`` and ``next_state``."""
    game_window = f"OVER (PARTITION BY {', '.join(GAME_KEY)} ORDER BY ply)"
    return (
        plies.selectExpr(
            "*",
            f"lead({state_col}) {game_window} AS next_state",
            f"row_number() {game_window} AS plies_so_far",
        )
        .filter(f"next_state IS DISTINCT FROM {state_col}")
        .selectExpr(
            "*", f"plies_so_far - lag(plies_so_far, 1, 0) {game_window} AS length"
        )
    )


def endgame_score_by_band(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Compute the stronger side's mean score and the mean entry ply per endgame and rating band."""
    move_lists = join_game_columns(
        _collect_endgame_moves(plies), games, "result", "rating_band"
    )
    occurrences = (
        with_material(explode_moves(move_lists))
        .groupBy(
            *GAME_KEY,
            "result",
            "rating_band",
            "material_signature",
            "stronger_is_white",
        )
        .agg(F.expr("min(ply) AS entry_ply"))
    )
    return occurrences.groupBy("material_signature", "rating_band").agg(
        F.expr("count(*) AS frequency"),
        F.avg(score(F.col("result"), F.col("stronger_is_white"))).alias("avg_score"),
        F.expr("avg(entry_ply) AS avg_entry_ply"),
    )


def endgame_transitions(plies: DataFrame) -> DataFrame:
    """Count transitions from each endgame to the next (or to ``end``), with the mean plies spent before each."""
    runs = _collapse_state_runs(
        with_material(explode_moves(_collect_endgame_moves(plies))),
        "material_signature",
    )
    return (
        runs.groupBy(
            F.expr("material_signature AS from_signature"),
            F.expr("nvl(next_state, 'end') AS to_signature"),
        )
        .agg(F.expr("count(*) AS transitions"), F.expr("avg(length) AS avg_stay_plies"))
        .selectExpr(
            "*",
            "transitions / sum(transitions) OVER (PARTITION BY from_signature) AS share",
        )
    )


def endgame_outcome_chain(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Estimate result probabilities for each material state from the transitions observed in finished games.

    Estimates for rare endgames benefit from the common ones they simplify into. The transitions form an absorbing
    Markov chain; squaring its matrix doubles the number of steps, so it converges in a few joins.
    """
    move_lists = join_game_columns(
        _collect_endgame_moves(plies), games, "result"
    ).filter(F.col("result").isin(FINISHED_RESULTS))
    states = with_material(explode_moves(move_lists)).selectExpr(
        "*", "concat(white_pieces, ' ', black_pieces) AS state"
    )
    counts = (
        _collapse_state_runs(states, "state")
        .groupBy("state", F.expr("nvl(next_state, result) AS target"))
        .count()
    )
    matrix = counts.selectExpr(
        "*", "sum(count) OVER (PARTITION BY state) AS stays"
    ).selectExpr("state", "stays", "target", "count / stays AS chance")
    not_converged = ~F.col("target").isin(FINISHED_RESULTS) & (
        F.col("chance") > _CONVERGENCE_TOLERANCE
    )
    iteration = IterationState()
    matrix = iteration.advance(matrix)
    while not matrix.filter(not_converged).isEmpty():
        matrix = iteration.advance(
            _square_transition_matrix(_square_transition_matrix(matrix))
        )
    result_by_column = {"p_white": WHITE_WIN, "p_draw": DRAW, "p_black": BLACK_WIN}
    piece_cols = [
        F.expr("split_part(state, ' ', 1) AS white_pieces"),
        F.expr("split_part(state, ' ', 2) AS black_pieces"),
    ]
    return matrix.groupBy(*piece_cols, "stays").agg(
        *(
            F.expr(f"sum(if(target = '{result}', chance, 0)) AS {name}")
            for name, result in result_by_column.items()
        )
    )


def _square_transition_matrix(matrix: DataFrame) -> DataFrame:
    """Return the two-step transition matrix. Results are absorbing states and have no outgoing rows."""
    next_step = matrix.selectExpr(
        "state AS target", "target AS onward", "chance AS onward_chance"
    )
    return (
        matrix.join(next_step, "target", "left")
        .groupBy("state", "stays", F.expr("nvl(onward, target) AS target"))
        .agg(F.expr("sum(chance * nvl(onward_chance, 1)) AS chance"))
    )
