"""Aggregate evaluations per position and use them to impute missing move evaluations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.fen import normalized_fen
from plyworks.operators.games import HAS_EVAL, explode_moves, collect_move_lists
from plyworks.operators.skew import lookup_join, salted_join
from plyworks.schemas import GAME_KEY, PLIES

_OWN_EVAL_COLUMNS = f"if({HAS_EVAL}, 'own', 'none') AS eval_source", "0L AS support"


def with_next_position(plies: DataFrame) -> DataFrame:
    """Return the plies of consistent games with ``leads_to``, the next ply's position (null if unavailable)."""
    fields = [name for name in PLIES.names if name not in (*GAME_KEY, "ply")]
    moves = explode_moves(
        collect_move_lists(plies, *fields), fen_after=("fen_before", 1)
    )
    next_position = F.when(
        F.col("fen_after").isNotNull(), normalized_fen(F.col("fen_after"))
    )
    return moves.select(*PLIES.names, next_position.alias("leads_to"))


def compute_position_values(moves: DataFrame) -> DataFrame:
    """Compute the lower median (``value_cp``) and count of the evaluations of moves leading to each position.

    The aggregate buffers one count per distinct evaluation, so its memory use doesn't scale with position frequency.
    """
    evaluated_moves = moves.filter(f"{HAS_EVAL} AND leads_to IS NOT NULL")
    return evaluated_moves.groupBy(F.col("leads_to").alias("normalized_fen")).agg(
        F.expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY eval_cp)) AS value_cp"),
        F.expr("count(*) AS observations"),
    )


def impute_evaluations(
    plies: DataFrame, moves: DataFrame, position_values: DataFrame
) -> DataFrame:
    """Return all plies with missing evaluations imputed, adding ``eval_source``, ``support`` and ``is_sound``.

    ``moves`` is the stored output of ``with_next_position(plies)``. ``support`` is the number of observations behind
    an imputed value. Rows of games absent from ``moves`` pass through unchanged, with ``is_sound`` set to false.
    """
    is_imputable = "eval_cp IS NULL AND leads_to IS NOT NULL"
    value_lookup = position_values.withColumnRenamed("normalized_fen", "leads_to")
    imputed = (
        salted_join(
            moves.filter(is_imputable), value_lookup, ["leads_to"], GAME_KEY, "left"
        )
        .withColumn("eval_cp", F.col("value_cp"))
        .selectExpr(
            *PLIES.names,
            f"if({HAS_EVAL}, 'borrowed', 'none')",
            "nvl(observations, 0)",
            "true",
        )
    )
    unchanged = moves.filter(f"NOT ({is_imputable})").selectExpr(
        *PLIES.names, *_OWN_EVAL_COLUMNS, "true AS is_sound"
    )
    skipped = lookup_join(
        plies, moves.select(*GAME_KEY).distinct(), GAME_KEY, "left_anti"
    )
    return unchanged.union(imputed).union(
        skipped.selectExpr(*PLIES.names, *_OWN_EVAL_COLUMNS, "false")
    )
