"""Storage for parsed corpora, written by ingestion and read by analysis."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.runtime.folders import exists, find_first_match, make_dirs, glob_paths
from plyworks.runtime.session import run_concurrently, writing_unsorted
from plyworks.runtime.workspace import marked_until_done, scratch_folder
from plyworks.schemas import BROKEN_FILES, DATED_GAMES, PLIES
from plyworks.sinks.corpus_table import (
    CorpusTable,
    collect_corpus_ids,
    repartition_for_write,
)

# Partitioning options for the games table. Month and rating band enable partition pruning when reading a slice;
# partitioning by corpus alone suits a store that is scanned in full or corrected often.
SLICE_PARTITION_COLUMNS = ("year_month", "rating_band")
CORPUS_PARTITION_COLUMNS = ("corpus_id",)
CORPUS_SLICE_PARTITION_COLUMNS = CORPUS_PARTITION_COLUMNS + SLICE_PARTITION_COLUMNS


class CorpusStore:
    """Three tables under one root directory. The default layout is::

        games/corpus_id=.../year_month=.../rating_band=.../
        plies/corpus_id=.../
        broken_files/corpus_id=.../

    For frequently corrected stores, ``ply_buckets`` hash-partitions each corpus's plies by game, so a correction
    rewrites only one bucket. The bucket count is fixed on the first write and persisted with the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_columns: Sequence[str] = CORPUS_SLICE_PARTITION_COLUMNS,
        ply_buckets: int = 0,
    ) -> None:
        self.spark = spark
        self.folder = folder
        if exists(spark, f"{folder}/plies"):
            ply_buckets = int(
                (find_first_match(spark, folder, "ply-buckets-*") or "0").rpartition(
                    "-"
                )[2]
            )
        self.ply_buckets = ply_buckets
        self.games = CorpusTable(
            spark, f"{folder}/games", DATED_GAMES, partition_columns
        )
        self.plies = CorpusTable(
            spark,
            f"{folder}/plies",
            PLIES,
            (
                [*CORPUS_PARTITION_COLUMNS, "bucket"]
                if ply_buckets
                else CORPUS_PARTITION_COLUMNS
            ),
        )
        self.broken_files = CorpusTable(spark, f"{folder}/broken_files", BROKEN_FILES)

    def with_games(self, corpus_ids: Sequence[str]) -> set[str]:
        """Return the subset of ``corpus_ids`` with at least one game."""
        return set(collect_corpus_ids(self.games.read(corpus_ids)))

    def is_unfinished(self, corpus_id: str) -> bool:
        """Check for an incomplete write of the corpus. A completed write leaves a plies directory, even if empty."""
        if any(
            exists(self.spark, marker)
            for marker in self._marks(None) + self._marks([corpus_id])
        ):
            return True
        has_games, has_plies = (
            exists(self.spark, table.corpus_folder(corpus_id))
            for table in (self.games, self.plies)
        )
        return has_games and not has_plies

    def inventory(self) -> DataFrame:
        """Return per-corpus counts of games, slices, declared plies and stored plies."""
        game_stats = (
            self.games.read()
            .groupBy("corpus_id")
            .agg(
                F.expr("count(*) AS game_rows"),
                F.count_distinct(*SLICE_PARTITION_COLUMNS).alias("slices"),
                F.expr("sum(ply_count) AS declared_plies"),
            )
        )
        ply_counts = (
            self.plies.read().groupBy("corpus_id").agg(F.expr("count(*) AS ply_rows"))
        )
        return game_stats.join(ply_counts, "corpus_id", "left").fillna(0, "ply_rows")

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column hashed from ``game_id`` if the store buckets its plies."""
        bucket = F.pmod(F.xxhash64("game_id"), self.ply_buckets).cast("string")
        return df.withColumn("bucket", bucket) if self.ply_buckets else df

    def write(
        self,
        games: DataFrame,
        plies: DataFrame,
        corpus_ids: Sequence[str] | None = None,
    ) -> None:
        """Overwrite games and plies for the given corpora (all by default).

        Both tables are fully staged first, so a failure during staging leaves the store unchanged. The corpora are
        marked unfinished while the files are swapped in; if interrupted, they stay marked until rewritten.
        """
        with scratch_folder(self.spark, "_staging", inside=self.folder) as staging_dir:
            staging_store = CorpusStore(
                self.spark, staging_dir, self.games.partition_columns, self.ply_buckets
            )
            # Apply the config before either write starts: Spark fails a write if its config changes during planning.
            with writing_unsorted(plies.sparkSession):
                run_concurrently(
                    self.spark,
                    [
                        partial(staging_store.write_games, games),
                        partial(staging_store.write_plies, plies),
                    ],
                )
            for corpus_dir in glob_paths(
                self.spark, staging_store.games.folder, "corpus_id=*"
            ):
                make_dirs(
                    self.spark,
                    f"{staging_store.plies.folder}/{corpus_dir.rpartition('/')[2]}",
                )
            with marked_until_done(self.spark, self._marks(corpus_ids)):
                self._remember_buckets()
                self.games.take_over(staging_store.games, corpus_ids)
                self.plies.take_over(staging_store.plies, corpus_ids)

    def write_games(
        self, games: DataFrame, corpus_ids: Sequence[str] | None = None
    ) -> None:
        """Overwrite only the games of the given corpora (all by default). The ``game_date`` column is optional."""
        output_df = games.select(
            [
                name
                for name in DATED_GAMES.names
                if name != "game_date" or name in games.columns
            ]
        )
        self.games.overwrite(
            repartition_for_write(output_df, self.games.partition_columns), corpus_ids
        )

    def write_plies(
        self, plies: DataFrame, corpus_ids: Sequence[str] | None = None
    ) -> None:
        """Overwrite only the plies of the given corpora (all by default).

        This large table is shuffled only when bucketed. It is not sorted, since a task can read millions of plies;
        rows are streamed directly into each corpus's files.
        """
        df = self.with_bucket(plies.select(PLIES.names))
        output_df = (
            repartition_for_write(df, ["corpus_id", "bucket"])
            if self.ply_buckets
            else df
        )
        self._remember_buckets()
        with writing_unsorted(df.sparkSession):
            self.plies.overwrite(output_df, corpus_ids)

    def _remember_buckets(self) -> None:
        if self.ply_buckets:
            make_dirs(self.spark, f"{self.folder}/ply-buckets-{self.ply_buckets}")

    def _marks(self, corpus_ids: Sequence[str] | None) -> list[str]:
        return [
            f"{self.folder}/unfinished/{path.rpartition('/')[2]}"
            for path in self.plies.folders(corpus_ids)
        ]
