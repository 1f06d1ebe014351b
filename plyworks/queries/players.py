"""Queries about players."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import players
from plyworks.sources.tables import TableReader


def player_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's results, peak rating and most played opening."""
    return players.player_records(TableReader(spark, folder).pgn_texts)


def player_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's monthly rating history per time control."""
    return players.player_rating_history(TableReader(spark, folder).pgn_texts)


def player_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate player strength from head-to-head results."""
    return players.player_strength(TableReader(spark, folder).pgn_texts)


def player_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Group players into pools, the connected components of the opponent graph."""
    return players.player_pools(TableReader(spark, folder).pgn_texts)
