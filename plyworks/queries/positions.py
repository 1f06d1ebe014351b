"""Queries about positions and the graph of moves that connect them."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import material, position_graph, positions
from plyworks.sources.tables import TableReader


def position_material(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the material on the board in each distinct position."""
    return material.position_material(TableReader(spark, folder).plies)


def middlegame_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Find positions beyond the opening book that occur in multiple games."""
    tables = TableReader(spark, folder)
    return positions.middlegame_positions(tables.games, tables.plies)


def opening_explorer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the moves played from each shared position, with their scores."""
    tables = TableReader(spark, folder)
    return positions.opening_explorer(tables.games, tables.plies)


def opening_novelties(spark: SparkSession, folder: str) -> DataFrame:
    """Find each game's first move that was not played from the same position in any earlier month."""
    tables = TableReader(spark, folder)
    return positions.opening_novelties(tables.games, tables.plies)


def position_top_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five highest-rated example games for each shared position."""
    tables = TableReader(spark, folder)
    return positions.position_top_games(tables.games, tables.plies)


def repeated_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return games with a threefold repetition and their outcomes."""
    tables = TableReader(spark, folder)
    return positions.repeated_positions(tables.games, tables.plies)


def position_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest path length to each position, in plies."""
    return position_graph.position_depths(TableReader(spark, folder).plies)


def main_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build each rating band's main line by following the most popular moves."""
    tables = TableReader(spark, folder)
    return position_graph.main_lines(tables.games, tables.plies)


def position_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank positions for study by how often a random walk over played moves visits them."""
    return position_graph.position_importance(TableReader(spark, folder).plies)
