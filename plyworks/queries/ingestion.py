"""Queries that ingest the archived files as configured in the corpora table, and return the written data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.plans.analysis import AnalysisJob, AnalysisRequest
from plyworks.plans.ingestion import ingest, build_ingest_requests
from plyworks.runtime.folders import exists
from plyworks.runtime.workspace import new_scratch_dir
from plyworks.schemas import GAMES
from plyworks.sinks.corpus_store import CorpusStore
from plyworks.sinks.metric_store import MetricStore
from plyworks.sinks.run_log import RunLog
from plyworks.sources.raw_folder import MONTHLY, SOURCE_TYPES, UPLOAD, land_files
from plyworks.sources.tables import TableReader


def _ingest_corpora(
    tables: TableReader,
    output: str | None,
    predicate: Column,
    replay: bool = False,
    use_dates: bool = False,
) -> tuple[CorpusStore, list[str]]:
    """Land the matching corpora's files in ``raw``, ingest them into ``parsed``, and return the store and corpus IDs."""
    spark = tables.spark
    output = output or new_scratch_dir(tables.spark, "ingestion")
    raw_dir = f"{output}/raw"
    store = CorpusStore(spark, f"{output}/parsed")
    candidate_requests = build_ingest_requests(
        tables.corpora.filter(predicate).withColumn("replay", F.lit(replay)), use_dates
    )
    land_files(
        tables.pgn_files.filter(
            F.col("corpus_id").isin(
                [request.corpus_id for request in candidate_requests]
            )
        ),
        raw_dir,
    )
    requests = [
        request
        for request in candidate_requests
        if exists(spark, *request.source.locations(raw_dir))
    ]
    ingest(requests, raw_dir, store)
    return store, [request.corpus_id for request in requests]


def _has_source_type(*source_types: str) -> Column:
    return F.col("source_type").isin(*source_types)


def ingest_monthly_dumps(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the monthly dumps with their rating band, time control and sampling filters, and return the games."""
    store, _ = _ingest_corpora(
        TableReader(spark, folder), output, _has_source_type(MONTHLY)
    )
    return store.games.read().select(GAMES.names)


def ingest_uploads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the uploaded files, and return the plies."""
    store, _ = _ingest_corpora(
        TableReader(spark, folder), output, _has_source_type(UPLOAD)
    )
    return store.plies.read()


def ingest_with_replay(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the corpora that have board replay enabled, and return the plies with their positions."""
    store, _ = _ingest_corpora(
        TableReader(spark, folder),
        output,
        _has_source_type(*SOURCE_TYPES) & F.col("replay"),
        replay=True,
    )
    return store.plies.read()


def ingest_date_range(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each corpus with its date range filter also applied, and return the games with their dates."""
    store, _ = _ingest_corpora(
        TableReader(spark, folder),
        output,
        _has_source_type(*SOURCE_TYPES),
        use_dates=True,
    )
    return store.games.read().select(
        "corpus_id", "game_id", "game_date", "time_control", "rating_band", "ply_count"
    )


def dump_to_metrics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the replay-enabled monthly dumps, compute all five metrics, and return every published document."""
    output = output or new_scratch_dir(spark, "dump-to-metrics")
    predicate = _has_source_type(MONTHLY) & F.col("replay")
    store, corpus_ids = _ingest_corpora(
        TableReader(spark, folder), output, predicate, replay=True
    )
    job = AnalysisJob(
        store, MetricStore(spark, f"{output}/metrics"), RunLog(spark, f"{output}/runs")
    )
    for attempt in job.run_all(
        [
            AnalysisRequest(corpus_id)
            for corpus_id in sorted(store.with_games(corpus_ids))
        ]
    ):
        if attempt.error:
            raise attempt.error
    return job.outputs.overview()
