"""Queries about openings: their ECO codes and move sequences."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import accuracy, book, openings
from plyworks.sources.tables import TableReader


def opening_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each opening's results by rating band and time control, with all subtotals."""
    return openings.opening_splits(TableReader(spark, folder).games)


def opening_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each opening's popularity and White's results by month."""
    return openings.opening_monthly_trend(TableReader(spark, folder).games)


def corpus_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each corpus's opening choices and results with those of all other corpora."""
    return openings.corpus_comparison(TableReader(spark, folder).games)


def opening_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tree of opening move sequences with counts and results."""
    tables = TableReader(spark, folder)
    return book.opening_tree(tables.games, tables.plies)


def opening_minimax(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimax value of each opening line, assuming both sides play the best known reply."""
    return book.opening_minimax(TableReader(spark, folder).plies)


def transpositions(spark: SparkSession, folder: str) -> DataFrame:
    """Find opening positions reached by different move orders."""
    return book.transpositions(TableReader(spark, folder).plies)


def eco_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Propose an ECO code for each game that is missing one."""
    tables = TableReader(spark, folder)
    return book.eco_backfill(tables.games, tables.plies)


def opening_traps(spark: SparkSession, folder: str) -> DataFrame:
    """Find opening moves that occur in multiple games and are usually blunders."""
    return accuracy.opening_traps(TableReader(spark, folder).plies)
