"""Detect play that is unusually accurate and evenly timed for the player's rating.

Engine-assisted players make few errors and spend about as long on obvious moves as on hard ones. Each side of
each game is compared with its peer group on both criteria. Flags are for manual review and do not prove cheating.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.classes import rating_band
from plyworks.functions.fen import BOOK_PLIES
from plyworks.functions.quality import BLUNDER_CP, EVAL_LIMIT_CP
from plyworks.operators.accuracy import explode_moves_with_loss
from plyworks.operators.games import CLOCK_BEFORE, collect_move_lists, join_game_columns
from plyworks.runtime.workspace import materialize
from plyworks.schemas import GAME_KEY

MIN_MOVES = 15
BEST_MOVE_CP = 10
PRIOR_PEER_COUNT = 30

_PEER_GROUP_KEY = ["rating_band", "time_control"]

# Signal name -> (SQL expression, weight in the suspicion score). Higher signal values are more engine-like.
_SIGNALS = {
    "accuracy": ("-log1p(avg_loss)", 0.4),
    "best_moves": ("best_move_share", 0.3),
    "even_timing": ("-ln(think_spread + 0.05)", 0.3),
}


def build_performance_features(
    games: DataFrame, plies: DataFrame, min_moves: int = MIN_MOVES
) -> DataFrame:
    """Return features for each game and side with at least ``min_moves`` post-book moves in undecided positions.

    ``think_spread`` is the coefficient of variation of the think times. If the side's fastest move gained
    clock time, times are measured relative to that move to correct for the unknown increment.
    """
    move_lists = join_game_columns(
        collect_move_lists(plies, "side", "eval_cp", "clock_ms"),
        games,
        "white_elo",
        "black_elo",
        "time_control",
    )
    eligible_moves = explode_moves_with_loss(
        move_lists, clock_before=CLOCK_BEFORE
    ).filter(
        f"ply > {BOOK_PLIES} AND eval_before BETWEEN -{EVAL_LIMIT_CP} AND {EVAL_LIMIT_CP}"
    )
    spread_expr = "stddev(spent) / greatest(avg(spent) - least(min(spent), 0), 1)"
    performances = (
        eligible_moves.withColumn("spent", F.expr("double(clock_before) - clock_ms"))
        .groupBy(
            *GAME_KEY,
            "side",
            "time_control",
            F.expr("if(side = 'white', white_elo, black_elo) AS elo"),
        )
        .agg(
            F.expr("count(*) AS moves"),
            F.expr(f"avg(least(loss, {BLUNDER_CP})) AS avg_loss"),
            F.expr(f"count_if(loss <= {BEST_MOVE_CP}) / count(*) AS best_move_share"),
            F.expr(
                f"if(count(spent) >= {min_moves}, {spread_expr}, NULL) AS think_spread"
            ),
        )
    )
    return performances.filter(f"moves >= {min_moves}").withColumn(
        "rating_band", rating_band(F.col("elo"))
    )


def compute_suspicion_scores(performances: DataFrame) -> DataFrame:
    """Add a peer-group z-score for each signal, and their weighted mean as ``suspicion``.

    Peers share a rating band and time control. Small groups give noisy estimates, so each group's mean and variance
    are shrunk towards the global values with a prior weight of ``PRIOR_PEER_COUNT``. A signal that is null or has
    zero variance contributes 0.
    """
    moment_exprs = (
        f"struct(count({signal_expr}) AS n, nvl(avg({signal_expr}), 0) AS mean, nvl(var_pop({signal_expr}), 0) AS variance) AS {name}"
        for name, (signal_expr, _) in _SIGNALS.items()
    )
    aggregations = [F.expr("count(*) AS peers"), *map(F.expr, moment_exprs)]
    global_stats = performances.agg(*aggregations).first()

    def smooth_moment(name: str, moment: str) -> str:
        prior_expr = f"{PRIOR_PEER_COUNT} * {global_stats[name][moment]!r}D"
        return f"({name}.n * {name}.{moment} + {prior_expr}) / ({name}.n + {PRIOR_PEER_COUNT})"

    z_score_exprs = (
        f"try_divide({signal_expr} - {smooth_moment(name, 'mean')}, sqrt({smooth_moment(name, 'variance')})) AS {name}_z"
        for name, (signal_expr, _) in _SIGNALS.items()
    )
    suspicion_expr = " + ".join(
        f"{weight}D * nvl({name}_z, 0)" for name, (_, weight) in _SIGNALS.items()
    )
    with_peer_stats = performances.join(
        performances.groupBy(*_PEER_GROUP_KEY).agg(*aggregations), _PEER_GROUP_KEY
    )
    return with_peer_stats.selectExpr(
        *performances.columns, "peers", *z_score_exprs, f"{suspicion_expr} AS suspicion"
    )


def engine_like_play(
    games: DataFrame, plies: DataFrame, min_suspicion: float = 1.25
) -> DataFrame:
    """Return the performances flagged for review, with their supporting metrics.

    A flag requires an accuracy z-score of at least 1, a suspicion score of at least ``min_suspicion`` and, if
    clock data is available, timing at least as even as the peer average.
    """
    scored = compute_suspicion_scores(
        materialize(build_performance_features(games, plies))
    )
    flagged = scored.filter(
        f"accuracy_z >= 1 AND nvl(even_timing_z, 0) >= 0 AND suspicion >= {min_suspicion}"
    )
    return flagged.selectExpr("corpus_id", "* EXCEPT (corpus_id)")
