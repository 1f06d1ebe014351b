"""Input tables, each stored as a ``<table>.parquet`` file or directory under a common root."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plyworks.runtime.folders import literal
from plyworks.runtime.session import SMALL_TEXT_BYTES_PER_CORE, repartition_if_small
from plyworks.schemas import INPUT_TABLES


class TableReader:
    """Lazily reads the input tables in a directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[table_name]).parquet(
            literal(f"{self.folder}/{table_name}.parquet")
        )

    def _read_texts(self, table_name: str) -> DataFrame:
        """Read a PGN table and repartition it by its unique ID if small, since parsing costs far more than reading."""
        return repartition_if_small(
            self._read(table_name),
            INPUT_TABLES[table_name].names[:1],
            SMALL_TEXT_BYTES_PER_CORE,
        )

    @cached_property
    def pgn_files(self) -> DataFrame:
        return self._read_texts("pgn_files")

    @cached_property
    def pgn_texts(self) -> DataFrame:
        return self._read_texts("pgn_texts")

    @cached_property
    def games(self) -> DataFrame:
        return self._read("games")

    @cached_property
    def plies(self) -> DataFrame:
        return self._read("plies")

    @cached_property
    def corpora(self) -> DataFrame:
        return self._read("corpora")

    @cached_property
    def analysis_requests(self) -> DataFrame:
        return self._read("analysis_requests")

    @cached_property
    def job_runs(self) -> DataFrame:
        return self._read("job_runs")
