"""Queries that backfill a streaming job from the stored tables, in several runs, and return its result."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.runtime.workspace import new_scratch_dir
from plyworks.sources.tables import TableReader
from plyworks.streaming.backfill import backfill
from plyworks.streaming.files import FileIngestion
from plyworks.streaming.job import StreamingJob
from plyworks.streaming.moves import BlunderAlerts, EndgameStats
from plyworks.streaming.texts import (
    HourlyActivity,
    LatestGames,
    OpeningStats,
    PlayerSessions,
)


def _run_backfill(
    job: type[StreamingJob], spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    return backfill(
        job(spark, output or new_scratch_dir(spark, "stream")),
        TableReader(spark, folder),
    )


def stream_ingest_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest files as they land, and return the ingestion results per file."""
    return _run_backfill(FileIngestion, spark, folder, output)


def stream_latest_games(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the latest version of each game in the stream."""
    return _run_backfill(LatestGames, spark, folder, output)


def stream_opening_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute opening statistics over the stream, retracting earlier versions of corrected games."""
    return _run_backfill(OpeningStats, spark, folder, output)


def stream_hourly_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count on-time and late-arriving games by event-time hour and time control."""
    return _run_backfill(HourlyActivity, spark, folder, output)


def stream_player_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group each player's games into sessions."""
    return _run_backfill(PlayerSessions, spark, folder, output)


def stream_blunder_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per blunder in the move stream."""
    return _run_backfill(BlunderAlerts, spark, folder, output)


def stream_endgame_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute endgame statistics from separate game and move streams."""
    return _run_backfill(EndgameStats, spark, folder, output)
