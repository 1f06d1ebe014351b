"""Approximate queries that trade a small, bounded error for much less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import sketches
from plyworks.sources.tables import TableReader


def approx_distinct_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct positions per corpus and across all corpora."""
    return sketches.approx_distinct_positions(TableReader(spark, folder).plies)


def approx_corpus_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap in opening positions for each pair of corpora."""
    return sketches.approx_corpus_overlap(TableReader(spark, folder).plies)


def approx_top_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent positions across all corpora."""
    return sketches.approx_top_positions(TableReader(spark, folder).plies)


def approx_think_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate think time quantiles by time control and game phase."""
    tables = TableReader(spark, folder)
    return sketches.approx_think_time_quantiles(tables.games, tables.plies)
