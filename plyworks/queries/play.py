"""Queries about move quality and game outcomes."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import accuracy, endgames, outcomes
from plyworks.sources.tables import TableReader


def move_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each move with its centipawn loss, blunder flag and think time."""
    return accuracy.move_quality(TableReader(spark, folder).plies)


def game_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each side's mean centipawn loss and blunder count per evaluated game."""
    return accuracy.game_accuracy(TableReader(spark, folder).plies)


def blunders_by_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the blunder rate by remaining clock time, time control and rating band."""
    tables = TableReader(spark, folder)
    return accuracy.blunders_by_clock(tables.games, tables.plies)


def missed_mates(spark: SparkSession, folder: str) -> DataFrame:
    """Find moves that missed a forced mate."""
    tables = TableReader(spark, folder)
    return accuracy.missed_mates(tables.games, tables.plies)


def tactic_puzzles(spark: SparkSession, folder: str) -> DataFrame:
    """Find positions where a blunder in an equal game was punished by the reply."""
    return accuracy.tactic_puzzles(TableReader(spark, folder).plies)


def trickiest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each corpus's top 20 positions by centipawn loss among those with long think times."""
    return accuracy.trickiest_positions(TableReader(spark, folder).plies)


def turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the move in each decisive game from which the winner kept a clear advantage."""
    tables = TableReader(spark, folder)
    return outcomes.turning_points(tables.games, tables.plies)


def advantage_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often an advantage of a given size is converted into a win."""
    tables = TableReader(spark, folder)
    return outcomes.advantage_conversion(tables.games, tables.plies)


def last_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last stored move of each game."""
    return outcomes.last_moves(TableReader(spark, folder).plies)


def endings_by_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how games end, by time control and rating band."""
    tables = TableReader(spark, folder)
    return outcomes.endings_by_speed(tables.games, tables.plies)


def rating_gap_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual results with the score expected from the rating gap."""
    return outcomes.rating_gap_outcomes(TableReader(spark, folder).games)


def endgame_score_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stronger side's score in each endgame, by rating band."""
    tables = TableReader(spark, folder)
    return endgames.endgame_score_by_band(tables.games, tables.plies)


def endgame_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the transitions between endgames and how long they take."""
    return endgames.endgame_transitions(TableReader(spark, folder).plies)


def endgame_outcome_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each endgame's win probability, propagated through its transitions to later endgames."""
    tables = TableReader(spark, folder)
    return endgames.endgame_outcome_chain(tables.games, tables.plies)
