"""Read uncompressed and zstd-compressed PGN files into one row per game."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.arrays import prevent_inlining
from plyworks.functions.text import decode_utf8, trimmed
from plyworks.runtime.folders import literal, qualify_path
from plyworks.runtime.session import (
    SMALL_TEXT_BYTES_PER_CORE,
    create_local_df,
    get_shuffle_partitions,
    repartition_if_small,
)
from plyworks.runtime.stores import ArrowFileSystems
from plyworks.runtime.workspace import materialize
from plyworks.schemas import BINARY, LONG, STRING, TIMESTAMP, schema
from plyworks.sources.file_io import COMPRESSED_SUFFIX, read_blocks

RANGE_BYTES = 32 * 2**20
FILES = schema(path=STRING, length=LONG)

_BLOCKS_PER_STAGED_FILE = 64
_LISTING_SCHEMA = schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)
_BLOCK_SCHEMA = schema(path=STRING, block=BINARY, error=STRING)

# Skip Hadoop checksum files and in-progress copies.
_IGNORED_FILE_PATTERN = re.compile(r"(/\.[^/]*\.crc|\._COPYING_)\Z")


def list_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of every file at the given file or directory locations.

    Unlike Spark's readers, this includes names that start with ``_`` or ``.``.
    """
    file_systems = ArrowFileSystems.of(spark)
    files = (
        file
        for location in locations
        for file in file_systems.files(qualify_path(spark, location))
    )
    rows = (
        {"path": path, "length": length}
        for path, length in files
        if not _IGNORED_FILE_PATTERN.search(path)
    )
    return create_local_df(spark, rows, FILES)


def list_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """List non-empty files that ``watch_files`` skips because a path component starts with ``_`` or ``.``."""
    relative_path = F.substr("path", F.lit(len(qualify_path(spark, folder)) + 1))
    return list_files(spark, [folder]).filter(
        relative_path.rlike("/[_.]") & (F.col("length") > 0)
    )


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a streaming DataFrame with the ``path`` and ``length`` of each file that lands under ``folder``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return reader.load(literal(folder)).select("path", "length")


def stage_blocks(
    files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Stage the listed files in a new directory as a table of small, decompressed blocks of complete games.

    Uncompressed files are read in parallel by byte range. A zstd file is not splittable, so one task decompresses it
    once. Parsing, by far the most expensive step, can then run on all executors. A corrupt file produces one row
    with an ``error`` and a null ``block``; any blocks already read from it are discarded.
    """
    spark = files.sparkSession
    num_splits_expr = (
        f"if(endswith(path, '{COMPRESSED_SUFFIX}'), 1, ceil(length / {range_bytes}))"
    )
    blocks = (
        files.filter("length > 0")
        .selectExpr(
            "path",
            f"{num_splits_expr} AS shares",
            f"explode(sequence(0L, {num_splits_expr} - 1)) AS share",
        )
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(partial(read_blocks, ArrowFileSystems.of(spark)), _BLOCK_SCHEMA)
    )
    blocks.write.option("maxRecordsPerFile", _BLOCKS_PER_STAGED_FILE).parquet(folder)
    staged_df = spark.read.schema(_BLOCK_SCHEMA).parquet(literal(folder))
    errors_df = staged_df.filter("error IS NOT NULL")
    if errors_df.count():
        errors_df = materialize(errors_df.dropDuplicates(["path"]))
        staged_df = staged_df.join(errors_df, "path", "left_anti").union(errors_df)
    return repartition_if_small(staged_df, ["path", "block"], SMALL_TEXT_BYTES_PER_CORE)


def split_into_games(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one ``pgn`` row per game, splitting before each Event tag that follows a blank line."""
    game_text = F.explode(F.split(decode_utf8(F.col("block")), r"\n\n(?=\[Event )"))
    pgn_df = blocks.withColumn("pgn", game_text).drop("block", "error")
    return pgn_df.withColumn("pgn", prevent_inlining(trimmed("pgn"))).filter(
        "pgn != ''"
    )


def broken_files(blocks: DataFrame) -> DataFrame:
    """Return the corrupt files, each with its ``error``."""
    return blocks.filter("error IS NOT NULL").drop("block")
