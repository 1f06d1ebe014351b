"""Player records, strengths and opponent pools, computed from raw texts, the only source of player names."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.results import DRAW, FINISHED_RESULTS, score, is_win
from plyworks.functions.tags import PLACEHOLDERS, UNKNOWN, has_two_players
from plyworks.operators.components import connected_components
from plyworks.operators.parsing import get_latest_versions, parse_games
from plyworks.operators.skew import SkewedKeys, salted_join
from plyworks.runtime.workspace import IterationState, materialize

SESSION_GAP_S = 30 * 60

_UPDATES_PER_CHECKPOINT = 2


def unpivot_players(games: DataFrame) -> DataFrame:
    """Unpivot each game between known players into two rows, adding ``player``, ``opponent`` and ``as_white``."""
    known_player_games = games.filter(has_two_players(F.col("white"), F.col("black")))
    return known_player_games.selectExpr(
        "*",
        "stack(2, white, black, true, black, white, false) AS (player, opponent, as_white)",
    )


def player_records(texts: DataFrame) -> DataFrame:
    """Aggregate each player's results, opponent count, peak rating and top opening from the latest game versions."""
    games = get_latest_versions(
        parse_games(texts), "white", "black", "white_elo", "black_elo", "result", "eco"
    )
    result = F.col("result")
    as_white = F.col("as_white")
    eco = F.col("eco")
    player_games = unpivot_players(games)
    records = player_games.groupBy("player").agg(
        F.expr("count(*) AS game_count"),
        F.count_if(is_win(result, as_white)).alias("wins"),
        F.count_if(result == DRAW).alias("draws"),
        F.count_if(is_win(result, ~as_white)).alias("losses"),
        F.expr("count(DISTINCT opponent) AS opponents"),
        F.expr("max(if(as_white, white_elo, black_elo)) AS peak_elo"),
    )
    opening_counts = (
        player_games.filter(~eco.isin(PLACEHOLDERS)).groupBy("player", "eco").count()
    )
    top_openings = opening_counts.groupBy("player").agg(
        F.expr("min(struct(-count, eco)).eco AS favourite_eco")
    )
    return records.join(top_openings, "player", "left")


def player_rating_history(texts: DataFrame) -> DataFrame:
    """Return each player's first, last and peak rating per month and time control.

    Each time control has its own rating history. ``change`` is the difference between the month's last rating
    and that of the previous active month, and is null for the first month. Games are ordered by date, start time
    and text ID, nulls first. Games with an unknown month are grouped into a separate row with a null ``change``.
    """
    game_columns = [
        "white",
        "black",
        "white_elo",
        "black_elo",
        "time_control",
        "year_month",
        "game_date",
        "start",
    ]
    rated_games = (
        unpivot_players(get_latest_versions(parse_games(texts), *game_columns))
        .withColumn("elo", F.expr("if(as_white, white_elo, black_elo)"))
        .filter("elo IS NOT NULL")
    )
    monthly_ratings = rated_games.groupBy("player", "time_control", "year_month").agg(
        F.expr("count(*) AS game_count"),
        F.expr("min(struct(game_date, start, text_id, elo)).elo AS first_elo"),
        F.expr("max(struct(game_date, start, text_id, elo)).elo AS last_elo"),
        F.expr("max(elo) AS peak_elo"),
    )
    previous_elo = (
        "lag(last_elo) OVER (PARTITION BY player, time_control ORDER BY year_month)"
    )
    return monthly_ratings.withColumn(
        "change",
        F.expr(
            f"if(year_month = '{UNKNOWN}', NULL, bigint(last_elo) - {previous_elo})"
        ),
    )


def player_strength(texts: DataFrame, updates: int = 20) -> DataFrame:
    """Fit Bradley-Terry strengths to finished games using simultaneous minorise-maximise updates (Hunter, 2004).

    A player of strength ``s`` is expected to score ``s / (s + t)`` against one of strength ``t``. As a prior, each
    player gets one virtual draw against strength 1, which keeps strengths finite for unbeaten players and positive
    for winless ones. Skewed keys, such as a bot with many opponents, are never shuffled into a single partition.
    """
    games = get_latest_versions(parse_games(texts), "white", "black", "result").filter(
        F.col("result").isin(FINISHED_RESULTS)
    )
    pairings = materialize(
        unpivot_players(games)
        .groupBy("player", "opponent")
        .agg(
            F.expr("count(*) AS games"),
            F.sum(score(F.col("result"), F.col("as_white"))).alias("points"),
        )
    )
    update_aggs = [
        F.expr("sum(games) AS game_count"),
        F.expr("sum(points) AS points"),
        F.expr(
            "(sum(points) + 0.5) / (1 / (max(own) + 1) + sum(games / (own + other))) AS strength"
        ),
    ]
    players = (
        pairings.selectExpr("*", "1D AS own", "1D AS other")
        .groupBy("player")
        .agg(*update_aggs)
    )
    skewed_players = SkewedKeys.find(pairings, ["player"])
    state = IterationState()
    skewed_opponents = replace(skewed_players, keys=["opponent"])
    for iteration in range(1, updates):
        strengths = players.select("player", "strength")
        if skewed_players or iteration % _UPDATES_PER_CHECKPOINT == 0:
            strengths = state.advance(strengths)
        player_strengths = strengths.toDF("player", "own")
        opponent_strengths = strengths.toDF("opponent", "other")
        players = (
            skewed_opponents.look_up(
                skewed_players.look_up(pairings, player_strengths), opponent_strengths
            )
            .groupBy("player")
            .agg(*update_aggs)
        )
    return players


def player_pools(texts: DataFrame) -> DataFrame:
    """Group players into pools, the connected components of the opponent graph.

    Ratings are comparable only within a pool. Each pool is named after its alphabetically first player.
    """
    edges = materialize(
        unpivot_players(parse_games(texts))
        .selectExpr("player AS node", "opponent AS neighbour")
        .distinct()
    )
    players = connected_components(edges).join(
        edges.groupBy("node").agg(F.expr("count(*) AS opponents")), "node"
    )
    players = materialize(players)
    pools = players.groupBy("component").agg(
        F.expr("min(node) AS pool"), F.expr("count(*) AS pool_size")
    )
    return salted_join(players, pools, ["component"], spread_by=["node"]).selectExpr(
        "node AS player", "pool", "pool_size", "opponents"
    )


def merge_sessions(intervals: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessionize each player's activity by merging intervals that are at most ``gap_s`` seconds apart.

    Input and output have ``player``, ``session_start``, ``last_start`` and ``game_count``; a single game is also
    an interval. Intervals that start in the same ``gap_s``-second bucket always merge, so pre-aggregating them
    limits the window to one row per bucket, however many games a bot plays.
    """
    session_aggs = [
        F.expr("min(session_start) AS session_start"),
        F.expr("max(last_start) AS last_start"),
        F.expr("sum(game_count) AS game_count"),
    ]
    buckets = intervals.groupBy(
        "player", F.expr(f"floor(unix_seconds(session_start) / {gap_s}) AS slot")
    ).agg(*session_aggs)
    player_window = "PARTITION BY player ORDER BY slot"
    previous_last_start = f"max(last_start) OVER ({player_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized = buckets.selectExpr(
        "*",
        f"unix_seconds(session_start) - unix_seconds({previous_last_start}) > {gap_s} AS after_break",
    ).selectExpr("*", f"count_if(after_break) OVER ({player_window}) AS session")
    return sessionized.groupBy("player", "session").agg(*session_aggs).drop("session")
