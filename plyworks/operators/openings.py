"""Opening reports by ECO code. They read only the games table and do not deduplicate it.

Each report aggregates by ECO code first, so window functions run only on the aggregated rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.classes import is_calendar_month, month_index
from plyworks.functions.results import count_results, result_rates, score, sum_results


def opening_splits(games: DataFrame) -> DataFrame:
    """Aggregate results per ECO code by rating band and time control, with all subtotals.

    Rolled-up dimensions are null. ``share`` is the code's fraction of all games with an ECO code in the same slice.
    """
    counts = (
        games.filter("eco != ''")
        .groupBy("eco", "rating_band", "time_control")
        .agg(*count_results("game_count"))
    )
    grouping_sets = [
        ["eco", *dims]
        for dims in (
            [],
            ["rating_band"],
            ["time_control"],
            ["rating_band", "time_control"],
        )
    ]
    splits = counts.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        *sum_results("game_count")
    )
    share = F.expr(
        "game_count / sum(game_count) OVER (PARTITION BY rating_band, time_control) AS share"
    )
    return splits.select(
        *grouping_sets[-1], "game_count", share, *result_rates("game_count")
    )


def opening_monthly_trend(games: DataFrame) -> DataFrame:
    """Compute each ECO code's share per calendar month, with its previous-month and rolling three-month shares.

    ``previous_share`` is 0 if the code wasn't played in the previous month, and null if no code was.
    """
    dated_games = games.filter("eco != ''").filter(
        is_calendar_month(F.col("year_month"))
    )
    counts = dated_games.groupBy("eco", "year_month").agg(*count_results("game_count"))
    counts = counts.withColumn("month", month_index(F.col("year_month")))
    totals = (
        counts.selectExpr(
            "month", "game_count", "explode(array(0, 1, 2)) AS months_ago"
        )
        .groupBy(F.expr("month + months_ago AS month"))
        .agg(
            F.expr("sum(game_count) FILTER (WHERE months_ago = 0) AS total"),
            F.expr("sum(game_count) FILTER (WHERE months_ago = 1) AS previous_total"),
            F.expr("sum(game_count) AS total_3m"),
        )
    )
    window_sum_template = (
        "sum(game_count) OVER (PARTITION BY eco ORDER BY month RANGE BETWEEN {})"
    )
    return counts.join(totals, "month").selectExpr(
        "eco",
        "year_month",
        "game_count",
        "game_count / total AS share",
        "white_wins / game_count AS white_win_rate",
        f"coalesce({window_sum_template.format('1 PRECEDING AND 1 PRECEDING')}, 0) / previous_total AS previous_share",
        f"{window_sum_template.format('2 PRECEDING AND CURRENT ROW')} / total_3m AS share_3m",
    )


def corpus_comparison(games: DataFrame) -> DataFrame:
    """Compare each opening's share and White's score in each corpus against all other corpora combined.

    A ``lift`` above 1 means the opening is overrepresented in the corpus.
    """
    counts = (
        games.filter("eco != ''")
        .groupBy("corpus_id", "eco")
        .agg(
            F.expr("count(*) AS game_count"),
            F.sum(score(F.col("result"), F.lit(True))).alias("points"),
        )
    )
    counts_with_totals = counts.select(
        "*",
        counts.agg(F.sum("game_count")).scalar().alias("all_games"),
        F.expr("sum(game_count) OVER (PARTITION BY corpus_id) AS corpus_games"),
        F.expr("sum(game_count) OVER (PARTITION BY eco) - game_count AS rest_count"),
        F.expr("sum(points) OVER (PARTITION BY eco) - points AS rest_points"),
    )
    return counts_with_totals.selectExpr(
        "corpus_id",
        "eco",
        "game_count",
        "game_count / corpus_games AS share",
        "try_divide(rest_count, all_games - corpus_games) AS rest_share",
        "try_divide(share, rest_share) AS lift",
        "points / game_count AS white_score",
        "try_divide(rest_points, rest_count) AS rest_white_score",
    )
