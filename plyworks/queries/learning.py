"""Queries that fit a model and return its predictions. Supervised models report on holdout games only."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.models import (
    blunder_risk,
    engine_like,
    opening_moves,
    rating_estimate,
    win_probability,
)
from plyworks.models.opening_clusters import cluster_openings
from plyworks.models.recommendations import recommend_openings
from plyworks.sources.tables import TableReader


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of each game result at every evaluated ply."""
    tables = TableReader(spark, folder)
    return win_probability.held_out_predictions(tables.games, tables.plies)


def blunder_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the risk of a blunder before each move."""
    tables = TableReader(spark, folder)
    return blunder_risk.predict_holdout(tables.games, tables.plies)


def rating_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each game's rating level from its move quality."""
    tables = TableReader(spark, folder)
    return rating_estimate.held_out_predictions(tables.games, tables.plies)


def opening_move_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which opening move a player of a given rating level will choose."""
    tables = TableReader(spark, folder)
    return opening_moves.held_out_predictions(tables.games, tables.plies)


def opening_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group openings into five clusters by their game statistics."""
    return cluster_openings(TableReader(spark, folder).games)


def opening_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to five openings that each player has not played yet."""
    return recommend_openings(TableReader(spark, folder).pgn_texts)


def engine_like_play(spark: SparkSession, folder: str) -> DataFrame:
    """Flag performances with engine-like accuracy and timing for manual review."""
    tables = TableReader(spark, folder)
    return engine_like.engine_like_play(tables.games, tables.plies)
