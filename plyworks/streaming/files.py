"""Streaming ingestion of PGN files from a landing directory."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plyworks.operators.parsing import explode_plies, parse_games
from plyworks.runtime.folders import literal, glob_paths
from plyworks.runtime.session import run_concurrently
from plyworks.runtime.workspace import persisted, scratch_folder
from plyworks.schemas import BROKEN_FILES, DATED_GAMES, LONG, PLIES, schema
from plyworks.sinks.corpus_store import SLICE_PARTITION_COLUMNS
from plyworks.sinks.corpus_table import (
    repartition_for_write,
    overwrite_parquet,
    read_folders,
)
from plyworks.sources import pgn_files
from plyworks.sources.raw_folder import land_files, parse_landed_file_ids
from plyworks.streaming.job import StreamingJob

logger = logging.getLogger(__name__)

TABLES = {
    "games": schema(DATED_GAMES, file_id=LONG),
    "plies": schema(PLIES, file_id=LONG),
    "broken_files": schema(BROKEN_FILES, file_id=LONG),
}


class FileIngestion(StreamingJob):
    """Appends the games and plies of every file that lands under a ``corpus-<corpus_id>`` directory.

    The checkpoint assigns each file to one micro-batch, and each batch overwrites its own ``batch_id`` partition in
    every table, so files are ingested exactly once across restarts.

    Spark's file source treats names starting with ``_`` or ``.`` as in-progress uploads. These files are recorded in
    ``skipped_files`` at startup and after every batch, and are ingested once they are renamed.
    """

    FEEDS = ("pgn_files",)

    _watched: str | None = None

    def feed(self, name: str, input_dir: str) -> DataFrame:
        self._watched = input_dir
        self._report_skipped()
        return pgn_files.watch_files(self.spark, input_dir)

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        land_files(df, input_dir)

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        return files_df.writeStream.foreachBatch(self.ingest_batch)

    def ingest_batch(self, files_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark, "decompressed") as staging_dir:
            blocks_df = pgn_files.stage_blocks(files_df, staging_dir).withColumns(
                parse_landed_file_ids("path")
            )
            games_df = parse_games(pgn_files.split_into_games(blocks_df)).select(
                *TABLES["games"].names, "line", "sans"
            )
            with persisted(games_df):
                plies_df = explode_plies(games_df)
                broken_files_df = pgn_files.broken_files(blocks_df)
                write_tasks = [
                    partial(
                        self._write,
                        "games",
                        batch_id,
                        repartition_for_write(games_df, SLICE_PARTITION_COLUMNS),
                        SLICE_PARTITION_COLUMNS,
                    ),
                    partial(self._write, "plies", batch_id, plies_df),
                    partial(self._write, "broken_files", batch_id, broken_files_df),
                ]
                run_concurrently(files_df.sparkSession, write_tasks)
        self._report_skipped()

    def skipped_files(self) -> DataFrame:
        return self.spark.read.schema(pgn_files.FILES).parquet(
            literal(f"{self.folder}/skipped_files")
        )

    def _report_skipped(self) -> None:
        if self._watched:
            overwrite_parquet(
                pgn_files.list_hidden_files(self.spark, self._watched),
                f"{self.folder}/skipped_files",
            )
            if skipped_count := self.skipped_files().count():
                logger.warning(
                    "%d files in %s have hidden names and wait to be renamed",
                    skipped_count,
                    self._watched,
                )

    def _write(
        self, table: str, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        overwrite_parquet(
            df.select(TABLES[table].names),
            f"{self.folder}/{table}/batch_id={batch_id}",
            partition_by,
        )

    def read(self, table: str) -> DataFrame:
        """Read the completed batches of ``games``, ``plies`` or ``broken_files``."""
        table_dir = f"{self.folder}/{table}"
        table_schema = TABLES[table]
        batch_dirs = [
            marker.rpartition("/")[0]
            for marker in glob_paths(self.spark, table_dir, "batch_id=*/_SUCCESS")
        ]
        return read_folders(self.spark, table_dir, batch_dirs, table_schema).select(
            table_schema.names
        )

    def result(self) -> DataFrame:
        """Return each file's game, ply and evaluated-ply counts, and its latest month."""
        game_stats_df = (
            self.read("games")
            .groupBy("file_id", "corpus_id")
            .agg(
                F.expr("count(*) AS game_rows"), F.expr("max(year_month) AS last_month")
            )
        )
        ply_stats_df = (
            self.read("plies")
            .groupBy("file_id", "corpus_id")
            .agg(F.expr("count(*) AS ply_rows"), F.expr("count(eval_cp) AS eval_rows"))
        )
        stats_df = game_stats_df.join(
            ply_stats_df, ["file_id", "corpus_id"], "left"
        ).fillna(0, ["ply_rows", "eval_rows"])
        return stats_df.select(
            "file_id", "corpus_id", "game_rows", "ply_rows", "eval_rows", "last_month"
        )
