"""Reports on game terminations and on actual results versus those expected from ratings and evaluations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions import results
from plyworks.functions.results import BLACK_WIN, DRAW, FINISHED_RESULTS, WHITE_WIN
from plyworks.operators.games import HAS_EVAL, collect_move_lists, join_game_columns
from plyworks.schemas import GAME_KEY

LEAD_THRESHOLDS_CP = (100, 300, 500, 900)
DECISIVE_LEAD_CP = 300
RATING_GAP_STEP = 100


def last_moves(plies: DataFrame) -> DataFrame:
    """Return the SAN of each game's highest ply as ``last_san``, breaking ties by the greatest SAN."""
    return plies.groupBy(*GAME_KEY).agg(F.expr("max(struct(ply, san)).san AS last_san"))


def count_endings(games: DataFrame, plies: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate ``game_count`` and ``ply_total`` by the given dimensions and termination ``kind``.

    Games are pre-aggregated by id, so a skewed id contributes only a few rows to the join.
    """
    termination = results.parse_termination(F.col("termination")).alias("stated")
    game_counts = games.groupBy(
        *dict.fromkeys([*GAME_KEY, *dimensions]), termination
    ).agg(F.expr("count(*) AS game_count"), F.expr("sum(ply_count) AS ply_total"))
    kind = results.termination_kind(F.col("stated"), F.col("last_san")).alias("kind")
    return (
        game_counts.join(last_moves(plies), GAME_KEY, "left")
        .groupBy(*dimensions, kind)
        .agg(
            F.expr("sum(game_count) AS game_count"),
            F.expr("sum(ply_total) AS ply_total"),
        )
    )


def endings_by_speed(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Compute the share of mates, timeouts, resignations and other endings per time control and rating band."""
    return count_endings(games, plies, "time_control", "rating_band").selectExpr(
        "* EXCEPT (ply_total)",
        "game_count / sum(game_count) OVER (PARTITION BY time_control, rating_band) AS share",
        "ply_total / game_count AS avg_ply_count",
    )


def rating_gap_outcomes(
    games: DataFrame, bin_width: int = RATING_GAP_STEP
) -> DataFrame:
    """Compute White's actual and expected score in finished, rated games by time control and binned rating advantage."""
    rated_games = games.filter(F.col("result").isin(FINISHED_RESULTS)).filter(
        "white_elo IS NOT NULL AND black_elo IS NOT NULL"
    )
    return (
        rated_games.withColumn("gap", F.expr("bigint(white_elo) - black_elo"))
        .groupBy("time_control", F.expr(f"gap - pmod(gap, {bin_width}) AS gap_from"))
        .agg(
            F.expr("count(*) AS game_count"),
            F.avg(results.score(F.col("result"), F.lit(True))).alias("white_score"),
            F.avg(results.expected_score(F.col("gap"))).alias("expected_score"),
            F.expr(f"count_if(result = '{DRAW}') / count(*) AS draw_rate"),
            F.expr(
                f"count_if(result = '{WHITE_WIN}' AND gap < 0 OR result = '{BLACK_WIN}' AND gap > 0) AS upsets"
            ),
        )
    )


def advantage_conversion(
    games: DataFrame,
    plies: DataFrame,
    thresholds_cp: tuple[int, ...] = LEAD_THRESHOLDS_CP,
) -> DataFrame:
    """Compute win, draw and loss rates in finished games for sides whose peak advantage reached each ``lead_cp``."""
    move_lists = join_game_columns(
        collect_move_lists(plies, "eval_cp", where=HAS_EVAL),
        games,
        "result",
        "rating_band",
        "time_control",
    )
    peak_leads = move_lists.filter(F.col("result").isin(FINISHED_RESULTS)).selectExpr(
        "* EXCEPT (moves)",
        "stack(2, true, bigint(array_max(moves.eval_cp)), false, -bigint(array_min(moves.eval_cp))) AS (white, peak)",
    )
    outcomes = peak_leads.withColumn(
        "outcome", results.outcome(F.col("result"), F.col("white"))
    ).withColumn("lead_cp", F.explode(F.lit(list(thresholds_cp))))
    rate_exprs = [
        F.expr(f"count_if(outcome = '{kind}') / count(*) AS {kind}_rate")
        for kind in ("win", "draw", "loss")
    ]
    return (
        outcomes.filter("peak >= lead_cp")
        .groupBy("rating_band", "time_control", "lead_cp")
        .agg(F.expr("count(*) AS cases"), *rate_exprs)
    )


def turning_points(
    games: DataFrame, plies: DataFrame, min_lead_cp: int = DECISIVE_LEAD_CP
) -> DataFrame:
    """Find each decisive game's first evaluated move from which the winner's lead stays at or above ``min_lead_cp``.

    ``worst_lead_cp`` is negative after a comeback. Games whose final lead is below the threshold are omitted.
    """
    move_lists = join_game_columns(
        collect_move_lists(plies, "side", "san", "eval_cp", where=HAS_EVAL),
        games,
        "result",
    )
    sign = F.expr(f"if(result = '{WHITE_WIN}', 1L, -1L)")
    decisive_games = move_lists.filter(
        F.col("result").isin(WHITE_WIN, BLACK_WIN)
    ).withColumn("sign", sign)
    low_lead_indices = f"transform(moves, (move, index) -> if(sign * move.eval_cp < {min_lead_cp}, index + 1, 0))"
    return decisive_games.selectExpr(
        "*", f"inline(slice(moves, array_max({low_lead_indices}) + 1, 1))"
    ).selectExpr(
        "corpus_id",
        "game_id",
        "if(sign > 0, 'white', 'black') AS winner",
        "ply",
        "side",
        "san",
        "sign * eval_cp AS lead_cp",
        "least(sign * array_min(moves.eval_cp), sign * array_max(moves.eval_cp)) AS worst_lead_cp",
    )
