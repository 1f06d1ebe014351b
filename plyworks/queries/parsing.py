"""Queries that parse raw PGN."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.operators import filters, parsing
from plyworks.operators.validation import explode_reasons
from plyworks.plans.maintenance import quarantine_invalid_texts
from plyworks.runtime.workspace import new_application_dir, new_scratch_dir
from plyworks.schemas import GAMES
from plyworks.sources import pgn_files
from plyworks.sources.file_io import COMPRESSED_SUFFIX
from plyworks.sources.raw_folder import land_files, parse_landed_file_ids
from plyworks.sources.tables import TableReader


def _scan_archived_files(tables: TableReader, output: str | None) -> DataFrame:
    spark = tables.spark
    output = output or new_scratch_dir(tables.spark, "scan")
    land_files(tables.pgn_files, f"{output}/raw")
    files = pgn_files.list_files(spark, [f"{output}/raw"])
    blocks = pgn_files.stage_blocks(
        files, new_application_dir(spark, "blocks")
    ).withColumns(parse_landed_file_ids("path"))
    pgn_files.broken_files(blocks).write.mode("overwrite").parquet(
        f"{output}/broken_files"
    )
    return blocks


def scan_pgn_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Land the archived files and return one PGN text per game. Corrupt files are recorded in ``broken_files``."""
    return pgn_files.split_into_games(
        _scan_archived_files(TableReader(spark, folder), output)
    ).select("file_id", "pgn")


def filter_funnel(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the games in each corpus's files that each of its filters would reject, without ingesting them."""
    tables = TableReader(spark, folder)
    blocks = _scan_archived_files(tables, output)
    games = parsing.parse_games(pgn_files.split_into_games(blocks), keep_untagged=True)
    return filters.filter_funnel(games, pgn_files.broken_files(blocks), tables.corpora)


def split_pgn_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Split loosely formatted, uncompressed uploads into games wherever a tag line follows movetext."""
    uncompressed_files = TableReader(spark, folder).pgn_files.filter(
        ~F.col("object_key").endswith(COMPRESSED_SUFFIX)
    )
    return parsing.split_blobs(uncompressed_files.select("file_id", "payload"))


def pgn_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each PGN text into one row per header tag."""
    return parsing.explode_tags(TableReader(spark, folder).pgn_texts).select(
        "text_id", "tag_key", "tag_value"
    )


def parse_games(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each PGN text into a row of the games table."""
    return parsing.parse_games(TableReader(spark, folder).pgn_texts).select(
        "text_id", *GAMES.names
    )


def classify_games(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each PGN text by time control and rating band, including the underlying duration and Elo."""
    games = parsing.parse_games(TableReader(spark, folder).pgn_texts)
    return games.select(
        "text_id", "estimated_seconds", "time_control", "game_elo", "rating_band"
    )


def parse_plies(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each PGN text into one row per main-line move, with its comment."""
    plies = parsing.explode_plies(
        parsing.parse_games(TableReader(spark, folder).pgn_texts)
    )
    return plies.select("text_id", "ply", "side", "san", "move_comment")


def parse_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each move's evaluation in centipawns and remaining clock time in milliseconds."""
    return parsing.parse_move_annotations(
        TableReader(spark, folder).pgn_texts.select("text_id", "pgn")
    )


def think_time_with_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each move's actual think time by adding back the clock increment."""
    return parsing.compute_think_times(
        TableReader(spark, folder).pgn_texts.select("text_id", "pgn")
    )


def pgn_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Route each PGN text to ``accepted`` or ``quarantined``, and return the quarantine reasons."""
    output = output or new_scratch_dir(spark, "screening")
    quarantined = quarantine_invalid_texts(
        TableReader(spark, folder).pgn_texts,
        f"{output}/accepted",
        f"{output}/quarantined",
    )
    return explode_reasons(quarantined).select(
        "text_id", "reason", "corpus_id", "at_ply"
    )
