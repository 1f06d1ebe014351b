"""Queries that publish metrics, either one metric for all corpora or by running the queued analysis requests."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.operators import metrics
from plyworks.plans.analysis import AnalysisJob, read_requests
from plyworks.plans.maintenance import store_tables
from plyworks.runtime.session import create_local_df
from plyworks.runtime.workspace import new_scratch_dir
from plyworks.schemas import BOOLEAN, JOB_RUNS, LONG, STRING, schema
from plyworks.sinks.corpus_store import CORPUS_PARTITION_COLUMNS
from plyworks.sinks.corpus_table import collect_corpus_ids
from plyworks.sinks.metric_store import MetricStore
from plyworks.sinks.run_log import SUCCEEDED, RunLog
from plyworks.sources.tables import TableReader

_PUBLISHED_SCHEMA = schema(
    request_id=LONG, metric=STRING, corpus_id=STRING, documents=LONG, total=LONG
)
_RESUMED_SCHEMA = schema(
    request_id=LONG,
    job_id=STRING,
    earlier_attempts=LONG,
    rerun=BOOLEAN,
    status=STRING,
    documents=LONG,
)


def _publish(
    metric: str, documents: DataFrame, source_df: DataFrame, output: str | None
) -> DataFrame:
    """Publish a metric for the corpora that occur in ``source_df``, and read its collection back."""
    store = MetricStore(
        documents.sparkSession,
        output or new_scratch_dir(documents.sparkSession, metric),
    )
    store.publish(metric, documents, collect_corpus_ids(source_df))
    return store.collection(metric).read()


def opening_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish how often each opening is played in each corpus, and the results of those games."""
    games = TableReader(spark, folder).games
    return _publish("openings", metrics.opening_stats(games), games, output)


def endgame_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish how often each endgame arises in each corpus, and how often the stronger side converts it."""
    tables = TableReader(spark, folder)
    return _publish(
        "endgames",
        metrics.endgame_stats(tables.games, tables.plies),
        tables.games,
        output,
    )


def position_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish how many games in each corpus reach each position, and the results of those games."""
    tables = TableReader(spark, folder)
    return _publish(
        "positions",
        metrics.position_stats(tables.games, tables.plies),
        tables.games,
        output,
    )


def tricky_positions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the mean loss, blunder probability and think time per corpus and position."""
    plies = TableReader(spark, folder).plies
    return _publish("tricky", metrics.tricky_positions(plies), plies, output)


def corpus_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish one summary document per corpus."""
    tables = TableReader(spark, folder)
    corpus_ids_df = tables.games.select("corpus_id").union(
        tables.corpora.select("corpus_id")
    )
    return _publish(
        "summary",
        metrics.corpus_summary(tables.games, tables.plies, tables.corpora),
        corpus_ids_df,
        output,
    )


def summary_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the summary's rating, ending and first-move distributions, for tools that can't read nested arrays."""
    tables = TableReader(spark, folder)
    return metrics.summary_breakdown(tables.games, tables.plies)


def _create_analysis_job(
    tables: TableReader, output: str | None, with_history: bool
) -> AnalysisJob:
    """Store the games and plies partitioned by corpus and create a job over them, optionally seeding its run log."""
    spark = tables.spark
    output = output or new_scratch_dir(tables.spark, "analysis")
    store = store_tables(tables, f"{output}/parsed", CORPUS_PARTITION_COLUMNS)
    run_log = RunLog(spark, f"{output}/runs")
    if with_history and run_log.read().isEmpty():
        run_log.append(tables.job_runs)
    return AnalysisJob(store, MetricStore(spark, f"{output}/metrics"), run_log)


def analysis_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run every queued request, and return the publish stats per request and metric."""
    tables = TableReader(spark, folder)
    attempts = _create_analysis_job(tables, output, with_history=False).run_all(
        read_requests(tables.analysis_requests)
    )
    rows = (
        asdict(attempt.request) | {"metric": metric} | asdict(stats)
        for attempt in attempts
        for metric, stats in attempt.published.items()
    )
    return create_local_df(spark, rows, _PUBLISHED_SCHEMA)


def analysis_run_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run every queued request, and return each new run record with its job's total record count."""
    tables = TableReader(spark, folder)
    job = _create_analysis_job(tables, output, with_history=True)
    attempts = job.run_all(read_requests(tables.analysis_requests))
    rows = (
        asdict(attempt.record) | {"request_id": attempt.request.request_id}
        for attempt in attempts
    )
    log_df = job.log.read()
    records = create_local_df(spark, rows, schema(JOB_RUNS, request_id=LONG)).join(
        log_df, JOB_RUNS.names, "left_semi"
    )
    return records.join(
        log_df.groupBy("job_id").agg(F.expr("count(*) AS job_records")), "job_id"
    ).selectExpr(
        "request_id",
        "job_id",
        "corpus_id",
        "job_type",
        "status",
        "error_text != '' AS has_error",
        "job_records",
    )


def analysis_resume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the queued requests, skipping those whose last attempt succeeded, and return every request's status."""
    tables = TableReader(spark, folder)
    requests = read_requests(tables.analysis_requests)
    results = _create_analysis_job(tables, output, with_history=True).resume(requests)
    rows = (
        {
            "request_id": request.request_id,
            "job_id": request.job,
            "earlier_attempts": history.attempts,
            "rerun": attempt is not None,
            "status": attempt.record.status if attempt else SUCCEEDED,
            "documents": (
                sum(stats.documents for stats in attempt.published.values())
                if attempt
                else 0
            ),
        }
        for request, (history, attempt) in zip(requests, results)
    )
    return create_local_df(spark, rows, _RESUMED_SCHEMA)
