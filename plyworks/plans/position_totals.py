"""Position totals across all corpora, updated incrementally as corpora are added and removed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.operators.metrics import count_position_results
from plyworks.runtime.folders import exists, literal
from plyworks.runtime.session import create_local_df
from plyworks.runtime.sizing import tasks_sized_for
from plyworks.schemas import INT, LONG, RESULT_TALLIES, STRING, schema
from plyworks.sinks.corpus_table import CorpusTable

TOTALS_SCHEMA = schema(
    schema(normalized_fen=STRING, corpus_count=LONG, reach_count=LONG), RESULT_TALLIES
)

_CONTRIBUTIONS_SCHEMA = schema(schema(corpus_id=STRING), TOTALS_SCHEMA)
_CHANGES_SCHEMA = schema(version=INT, corpus_id=STRING, sign=INT)


class PositionTotals:
    """A table of game and result counts per position, stored in one folder::

    contributions/corpus_id=.../   each corpus's counts, kept so that they can be subtracted exactly
    totals-0/, totals-1/           the current and previous totals, alternating by version
    changes/                       change log of the corpora that each version added or removed

    A change is committed by appending its log entry, which is the last step. Until then readers see the old
    totals, and an interrupted run is safe to retry. There must be only one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._contributions = CorpusTable(
            spark, f"{folder}/contributions", _CONTRIBUTIONS_SCHEMA
        )

    def read(self) -> DataFrame:
        return self._totals(self._state()[0])

    def corpus_ids(self) -> set[str]:
        """Return the ids of the corpora included in the totals."""
        return self._state()[1]

    def add(
        self, games: DataFrame, plies: DataFrame, corpus_ids: Iterable[str]
    ) -> None:
        """Add the given corpora to the totals, reading only their rows. Those already included are skipped."""
        version, included_ids = self._state()
        if ids_to_add := sorted(set(corpus_ids) - included_ids):
            is_new_corpus = F.col("corpus_id").isin(ids_to_add)
            counts_df = count_position_results(
                games.filter(is_new_corpus), plies.filter(is_new_corpus)
            )
            with tasks_sized_for(counts_df):
                self._contributions.overwrite(
                    counts_df.selectExpr("*", "1L AS corpus_count"), ids_to_add
                )
            self._apply(version, ids_to_add, sign=1)

    def withdraw(self, corpus_ids: Iterable[str]) -> None:
        """Subtract the given corpora from the totals. Their games aren't read and may already be deleted."""
        version, included_ids = self._state()
        if ids_to_remove := sorted(set(corpus_ids) & included_ids):
            self._apply(version, ids_to_remove, sign=-1)

    def _apply(self, version: int, corpus_ids: list[str], sign: int) -> None:
        key, *count_columns = TOTALS_SCHEMA.names
        delta_df = self._contributions.read(corpus_ids).selectExpr(
            key, *(f"{sign} * {name}" for name in count_columns)
        )
        merged_df = (
            self._totals(version)
            .union(delta_df)
            .groupBy(key)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
        )
        with tasks_sized_for(merged_df):
            merged_df.filter("corpus_count > 0").write.mode("overwrite").parquet(
                self._totals_folder(version + 1)
            )
        self._commit(version + 1, corpus_ids, sign)

    def _commit(self, version: int, corpus_ids: list[str], sign: int) -> None:
        entries = [
            {"version": version, "corpus_id": corpus_id, "sign": sign}
            for corpus_id in corpus_ids
        ]
        create_local_df(self.spark, entries, _CHANGES_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.folder}/changes")

    def _state(self) -> tuple[int, set[str]]:
        """Return the current version and the ids of the corpora it includes."""
        if not exists(self.spark, f"{self.folder}/changes"):
            return 0, set()
        changes = sorted(
            self.spark.read.schema(_CHANGES_SCHEMA)
            .parquet(literal(f"{self.folder}/changes"))
            .collect()
        )
        latest_signs = {change.corpus_id: change.sign for change in changes}
        return changes[-1].version if changes else 0, {
            corpus_id for corpus_id, sign in latest_signs.items() if sign > 0
        }

    def _totals(self, version: int) -> DataFrame:
        if version == 0:
            return create_local_df(self.spark, [], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            literal(self._totals_folder(version))
        )

    def _totals_folder(self, version: int) -> str:
        return f"{self.folder}/totals-{version % 2}"
