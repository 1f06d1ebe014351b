"""K-means clustering of openings by White win rate, draw rate and average game length."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.results import count_results
from plyworks.functions.tags import PLACEHOLDERS
from plyworks.models.training import feature_vector
from plyworks.runtime.workspace import materialize

FEATURE_COLUMNS = ["white_win_rate", "draw_rate", "avg_ply_count"]


def build_opening_features(games: DataFrame, min_games: int = 5) -> DataFrame:
    """Compute the clustering features for each ECO code with at least ``min_games`` rows."""
    games_with_eco = games.filter(~F.col("eco").isin(PLACEHOLDERS))
    eco_stats = games_with_eco.groupBy("eco").agg(
        F.expr("avg(ply_count) AS avg_ply_count"), *count_results("game_count")
    )
    return eco_stats.filter(f"game_count >= {min_games}").selectExpr(
        "eco",
        "game_count",
        "white_wins / game_count AS white_win_rate",
        "draws / game_count AS draw_rate",
        "avg_ply_count",
    )


def cluster_openings(
    games: DataFrame, num_clusters: int = 5, min_games: int = 5, seed: int = 1
) -> DataFrame:
    """Return the opening features with a ``cluster_id``. Features are standardised so they have equal weight."""
    opening_features = materialize(build_opening_features(games, min_games))
    feature_stats = opening_features.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in FEATURE_COLUMNS)
    ).first()
    scaled_exprs = [
        f"({name} - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if stddev
    ]
    if not scaled_exprs:
        return opening_features.withColumn("cluster_id", F.lit(0))
    examples = opening_features.select("*", feature_vector(scaled_exprs))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id"
    ).fit(examples)
    return model.transform(examples).drop("features")
