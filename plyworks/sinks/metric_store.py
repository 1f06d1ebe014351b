"""Storage for published metrics: one collection per metric, shared by all corpora, and a Parquet cache."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyworks import schemas
from plyworks.runtime.session import run_concurrently, choose_partition_count
from plyworks.runtime.sizing import estimate_task_count, tasks_sized_for
from plyworks.sinks.corpus_table import CorpusTable, collect_corpus_ids


@dataclass(frozen=True)
class CollectionSpec:
    """Schema and column roles for one metric's documents.

    ``key`` identifies a document within its corpus, ``ranking`` lists the descending sort columns, ``amount``
    is the count column and ``rate`` is the primary rate column. The summary has a single document per corpus,
    so it is neither ranked nor cached.
    """

    schema: StructType
    key: Sequence[str]
    ranking: Sequence[str]
    amount: str
    rate: str


COLLECTIONS = {
    "openings": CollectionSpec(
        schemas.OPENINGS,
        ["eco", "opening_name"],
        ["game_count"],
        "game_count",
        "white_win_rate",
    ),
    "endgames": CollectionSpec(
        schemas.ENDGAMES,
        ["material_signature"],
        ["frequency"],
        "frequency",
        "stronger_side_win_rate",
    ),
    "positions": CollectionSpec(
        schemas.POSITIONS,
        ["normalized_fen"],
        ["reach_count"],
        "reach_count",
        "white_win_rate",
    ),
    "tricky": CollectionSpec(
        schemas.TRICKY,
        key=["normalized_fen"],
        ranking=["avg_centipawn_loss", "avg_think_time_ms"],
        amount="support",
        rate="blunder_probability",
    ),
    "summary": CollectionSpec(schemas.SUMMARY, [], [], "total_games", "draw_rate"),
}


@dataclass(frozen=True)
class PublishStats:
    """Document count and sum of the ``amount`` column for one corpus in a collection."""

    documents: int = 0
    total: int = 0


@dataclass(frozen=True)
class Connector:
    """An external sink, such as a document database, written through any Spark data source.

    ``{collection}`` in an option value is replaced with the collection name. Adding a ``{corpus}`` placeholder
    gives each corpus its own target, so publishing one leaves the others untouched.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_per_corpus(self) -> bool:
        return any("{corpus}" in value for value in self.options.values())

    def write(
        self,
        df: DataFrame,
        collection: str,
        mode: str,
        corpus_ids: Sequence[str] | None = None,
    ) -> None:
        """Write to a single target or to one target per corpus. ``corpus_ids`` defaults to the corpora in ``df``."""

        def write_target(output_df: DataFrame, corpus_id: str) -> None:
            options = {
                name: value.replace("{collection}", collection).replace(
                    "{corpus}", f"corpus-{quote(corpus_id, '')}"
                )
                for name, value in self.options.items()
            }
            output_df.write.format(self.format).options(**options).mode(mode).save()

        if not self.is_per_corpus:
            write_target(df, "")
            return
        target_ids = collect_corpus_ids(df) if corpus_ids is None else corpus_ids
        run_concurrently(
            df.sparkSession,
            [
                partial(
                    write_target, df.filter(F.col("corpus_id") == corpus_id), corpus_id
                )
                for corpus_id in target_ids
            ],
        )


class MetricStore:
    """Published metrics under one root directory, optionally mirrored to an external store::

    collections/<metric>/corpus_id=.../
    cache/<metric>/corpus_id=.../
    """

    def __init__(
        self, spark: SparkSession, folder: str, mirror: Connector | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.mirror = mirror

    def collection(self, metric: str) -> CorpusTable:
        return CorpusTable(
            self.spark,
            f"{self.folder}/collections/{metric}",
            COLLECTIONS[metric].schema,
        )

    def cache(self, metric: str) -> CorpusTable:
        return CorpusTable(
            self.spark, f"{self.folder}/cache/{metric}", COLLECTIONS[metric].schema
        )

    def publish(
        self, metric: str, documents: DataFrame, corpus_ids: Sequence[str]
    ) -> None:
        """Overwrite the documents of the given corpora only. A corpus with no new documents is left empty.

        The metric is computed once and written to the cache, with each file sorted by rank. The cached data is
        then range-partitioned into the collection, so a large corpus is written in parallel and is globally
        sorted when read in file name order. Both steps scale their task count to the input size.
        """
        spec = COLLECTIONS[metric]
        collection = self.collection(metric)
        documents = documents.select(spec.schema.names)
        if spec.ranking:
            sort_columns = ["corpus_id", *map(F.desc, spec.ranking)]
            cache = self.cache(metric)
            with tasks_sized_for(documents):
                cache.overwrite(
                    documents.sortWithinPartitions(*sort_columns), corpus_ids
                )
            cached_df = cache.read(corpus_ids)
            num_partitions = max(
                choose_partition_count(cached_df), estimate_task_count(cached_df)
            )
            documents = cached_df.repartitionByRange(
                num_partitions, *sort_columns, *spec.key
            ).sortWithinPartitions(*sort_columns)
        collection.overwrite(documents, corpus_ids)
        if self.mirror:
            # Data sources can't delete selectively, so a single-target mirror needs a full refresh each time.
            refresh_ids = corpus_ids if self.mirror.is_per_corpus else None
            self.mirror.write(
                collection.read(refresh_ids), metric, "overwrite", refresh_ids
            )

    def sizes(self, metric: str, corpus_ids: Sequence[str]) -> dict[str, PublishStats]:
        """Return the collection's ``PublishStats`` for each of the given corpora."""
        documents = self.collection(metric).read(corpus_ids)
        totals = documents.groupBy("corpus_id").agg(
            F.count("*"), F.sum(COLLECTIONS[metric].amount)
        )
        return dict.fromkeys(corpus_ids, PublishStats()) | {
            corpus_id: PublishStats(*counts) for corpus_id, *counts in totals.collect()
        }

    def overview(self) -> DataFrame:
        """Union all collections as ``corpus_id``, ``metric``, ``item``, ``detail``, ``amount`` and ``rate``."""
        return reduce(DataFrame.union, map(self._headlines, COLLECTIONS))

    def _headlines(self, metric: str) -> DataFrame:
        spec = COLLECTIONS[metric]
        item, detail, *_ = *spec.key, "''", "''"
        columns = {
            "metric": f"'{metric}'",
            "item": item,
            "detail": detail,
            "amount": spec.amount,
            "rate": spec.rate,
        }
        select_exprs = (f"{expr} AS {name}" for name, expr in columns.items())
        return self.collection(metric).read().selectExpr("corpus_id", *select_exprs)
