"""The analysis job: read parsed corpora, compute the selected metrics, publish them and log the run."""

import logging
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.text import TRIM_CHARS
from plyworks.operators import metrics
from plyworks.operators.skew import SkewedKeys
from plyworks.runtime.session import create_local_df, run_concurrently
from plyworks.schemas import GAME_KEY, STRING, schema
from plyworks.sinks.corpus_store import CorpusStore
from plyworks.sinks.metric_store import COLLECTIONS, MetricStore, PublishStats
from plyworks.sinks.run_log import FAILED, SUCCEEDED, RunLog, RunRecord

logger = logging.getLogger(__name__)

JOB_TYPE = "analysis"
ALL_METRICS = tuple(COLLECTIONS)

# These read ``fen_before``, so they are empty for a corpus that was ingested without replay.
METRICS_REQUIRING_REPLAY = ("endgames", "positions", "tricky")


class UnknownCorpusError(LookupError):
    """The store has no games for the requested corpus."""


class IncompleteCorpusError(RuntimeError):
    """The corpus's last ingestion was interrupted before both its games and its plies were committed."""


def select_metrics(names: str | None) -> tuple[str, ...]:
    """Parse a comma-separated metric list, ignoring case and unknown names. Defaults to all metrics if none match."""
    requested = {name.strip(TRIM_CHARS).lower() for name in (names or "").split(",")}
    return tuple(metric for metric in ALL_METRICS if metric in requested) or ALL_METRICS


@dataclass(frozen=True)
class AnalysisRequest:
    """One corpus to analyse. ``book_plies`` and ``min_reach`` apply to positions, ``min_support`` to tricky."""

    corpus_id: str
    metrics: tuple[str, ...] = ALL_METRICS
    book_plies: int = 0
    min_reach: int = 1
    min_support: int = 1
    job_id: str | None = None
    request_id: int | None = None

    def __post_init__(self) -> None:
        if self.corpus_id is None:
            raise ValueError("an analysis needs a corpus")
        if unknown := set(self.metrics) - set(ALL_METRICS):
            raise ValueError(
                f"unknown metrics {sorted(unknown)}; expected some of {ALL_METRICS}"
            )

    @property
    def job(self) -> str:
        """The id used in the run log: the job id, falling back to the corpus id."""
        return self.corpus_id if self.job_id is None else self.job_id


@dataclass(frozen=True)
class AttemptResult:
    """The result of running a request: its run record, and either per-metric publish stats or the error."""

    request: AnalysisRequest
    record: RunRecord
    published: dict[str, PublishStats] = field(default_factory=dict)
    error: Exception | None = None


@dataclass(frozen=True)
class JobHistory:
    """A summary of a job's logged attempts. ``done`` is true if the last one to finish succeeded."""

    attempts: int = 0
    done: bool = False


def read_requests(queue_df: DataFrame) -> list[AnalysisRequest]:
    """Read queued requests in submission order. Requests without a corpus are skipped with a warning."""
    requests = []
    for row in sorted(queue_df.collect(), key=lambda row: row.request_id):
        params = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        selected_metrics = select_metrics(params.pop("jobs", None))
        try:
            requests.append(
                AnalysisRequest(
                    params.pop("corpus_id", None), selected_metrics, **params
                )
            )
        except ValueError as error:
            logger.warning("request %d is rejected: %s", row.request_id, error)
    return requests


class AnalysisJob:
    """Runs analysis requests against a store. Each attempt logs exactly one run record and is safe to retry."""

    def __init__(
        self,
        corpora: CorpusStore,
        outputs: MetricStore,
        run_log: RunLog,
        application: str | None = None,
    ) -> None:
        self.spark = corpora.spark
        self.corpora = corpora
        self.outputs = outputs
        self.log = run_log
        self.application = (
            self.spark.sparkContext.applicationId
            if application is None
            else application
        )

    def run(self, request: AnalysisRequest) -> AttemptResult:
        """Run one request. A failure is recorded and then raised."""
        [attempt] = self.run_all([request])
        if attempt.error:
            raise attempt.error
        return attempt

    def run_all(self, requests: Sequence[AnalysisRequest]) -> list[AttemptResult]:
        """Run requests as if sequentially and return a result for each. A failed request doesn't stop the others.

        Requests for different corpora are batched so that they share scans. Only a repeated request for
        the same corpus is deferred to a later batch.
        """
        batches = defaultdict(dict)
        request_counts = Counter()
        for index, request in enumerate(requests):
            batches[request_counts[request.corpus_id]][index] = request
            request_counts[request.corpus_id] += 1
        attempts = {}
        for batch in batches.values():
            results = self._attempt(list(batch.values()))
            self.log.record(attempt.record for attempt in results)
            attempts.update(zip(batch, results))
        return [attempts[index] for index in range(len(requests))]

    def histories(self, requests: Sequence[AnalysisRequest]) -> list[JobHistory]:
        """Return each request's job history from the run log, ignoring duplicate records."""
        job_keys = [
            {"job_id": request.job, "corpus_id": request.corpus_id}
            for request in requests
        ]
        jobs = create_local_df(
            self.spark, job_keys, schema(job_id=STRING, corpus_id=STRING)
        )
        records = (
            self.log.read()
            .filter(F.col("job_type") == JOB_TYPE)
            .join(jobs, jobs.columns, "left_semi")
            .distinct()
        )
        last_failed = F.expr(
            f"max(struct(finished_at_ms, status != '{SUCCEEDED}' AS failed)).failed"
        )
        rows = records.groupBy(*jobs.columns).agg(F.count("*"), ~last_failed).collect()
        history_by_key = {
            (job, corpus_id): JobHistory(attempts, done)
            for job, corpus_id, attempts, done in rows
        }
        return [
            history_by_key.get((request.job, request.corpus_id), JobHistory())
            for request in requests
        ]

    def resume(
        self, requests: Sequence[AnalysisRequest]
    ) -> list[tuple[JobHistory, AttemptResult | None]]:
        """Run only the requests that aren't done. Return every request's prior history and new attempt, if any."""
        histories = self.histories(requests)
        reruns = iter(
            self.run_all(
                [
                    request
                    for request, history in zip(requests, histories)
                    if not history.done
                ]
            )
        )
        return [
            (history, None if history.done else next(reruns)) for history in histories
        ]

    def _attempt(self, requests: Sequence[AnalysisRequest]) -> list[AttemptResult]:
        """Run requests for different corpora as one batch. On error, retry each separately to isolate the failure."""
        started_at_ms = _now_ms()
        try:
            corpus_errors = self._refusals([request.corpus_id for request in requests])
            published = self._publish_all(
                [
                    request
                    for request in requests
                    if request.corpus_id not in corpus_errors
                ]
            )
        except Exception as error:
            if len(requests) == 1:
                return [self._failure(requests[0], started_at_ms, error)]
            return [
                attempt for request in requests for attempt in self._attempt([request])
            ]
        return [
            (
                AttemptResult(
                    request,
                    self._record(request, started_at_ms, SUCCEEDED, ""),
                    published[request.corpus_id],
                )
                if request.corpus_id in published
                else self._failure(
                    request, started_at_ms, corpus_errors[request.corpus_id]
                )
            )
            for request in requests
        ]

    def _refusals(self, corpus_ids: Sequence[str]) -> dict[str, Exception]:
        """Return an error for each unknown or partially ingested corpus. Its published documents are left unchanged."""
        finished_ids = [
            corpus_id
            for corpus_id in corpus_ids
            if not self.corpora.is_unfinished(corpus_id)
        ]
        valid_ids = self.corpora.with_games(finished_ids)
        return {
            corpus_id: (
                UnknownCorpusError(f"no games of corpus {corpus_id!r}")
                if corpus_id in finished_ids
                else IncompleteCorpusError(
                    f"the ingestion of corpus {corpus_id!r} did not finish"
                )
            )
            for corpus_id in corpus_ids
            if corpus_id not in valid_ids
        }

    def _publish_all(
        self, requests: Sequence[AnalysisRequest]
    ) -> dict[str, dict[str, PublishStats]]:
        """Detect skewed game keys once, then publish each metric in one pass. Return stats by corpus and metric."""
        requests_by_metric = defaultdict(list)
        for request in requests:
            for metric in request.metrics:
                requests_by_metric[metric].append(request)
        replay_corpus_ids = {
            request.corpus_id
            for metric in METRICS_REQUIRING_REPLAY
            for request in requests_by_metric.get(metric, [])
        }
        skewed_keys = (
            SkewedKeys.find(self.corpora.plies.read(replay_corpus_ids), GAME_KEY)
            if replay_corpus_ids
            else None
        )
        publish_jobs = [
            partial(self._publish, metric, batch, skewed_keys)
            for metric, batch in requests_by_metric.items()
        ]
        stats_by_metric = dict(
            zip(requests_by_metric, run_concurrently(self.spark, publish_jobs))
        )
        return {
            request.corpus_id: {
                metric: stats_by_metric[metric][request.corpus_id]
                for metric in request.metrics
            }
            for request in requests
        }

    def _publish(
        self,
        metric: str,
        requests: Sequence[AnalysisRequest],
        skewed_keys: SkewedKeys | None,
    ) -> dict[str, PublishStats]:
        corpus_ids = [request.corpus_id for request in requests]
        games = self.corpora.games.read(corpus_ids)
        plies = self.corpora.plies.read(corpus_ids)
        get_setting = partial(_setting_per_corpus, requests)
        metric_builders: dict[str, Callable[[], DataFrame]] = {
            "openings": lambda: metrics.opening_stats(games),
            "endgames": lambda: metrics.endgame_stats(games, plies, skewed_keys),
            "positions": lambda: metrics.position_stats(
                games,
                plies,
                get_setting("book_plies"),
                get_setting("min_reach"),
                skewed_keys,
            ),
            "tricky": lambda: metrics.tricky_positions(
                plies, get_setting("min_support"), crowds=skewed_keys
            ),
            "summary": lambda: metrics.corpus_summary(games, plies),
        }
        self.outputs.publish(metric, metric_builders[metric](), corpus_ids)
        published = self.outputs.sizes(metric, corpus_ids)
        if metric in METRICS_REQUIRING_REPLAY and (
            empty_ids := [
                corpus_id
                for corpus_id, stats in published.items()
                if not stats.documents
            ]
        ):
            logger.info(
                "%s is empty for %s; it needs a corpus that was ingested with replay",
                metric,
                empty_ids,
            )
        return published

    def _failure(
        self, request: AnalysisRequest, started_at_ms: int, error: Exception
    ) -> AttemptResult:
        return AttemptResult(
            request,
            self._record(
                request, started_at_ms, FAILED, f"{type(error).__name__}: {error}"
            ),
            error=error,
        )

    def _record(
        self, request: AnalysisRequest, started_at_ms: int, status: str, error_text: str
    ) -> RunRecord:
        finished_at_ms = max(started_at_ms, _now_ms())
        return RunRecord(
            request.job,
            request.corpus_id,
            JOB_TYPE,
            status,
            self.application,
            started_at_ms,
            finished_at_ms,
            error_text,
        )


def _setting_per_corpus(requests: Iterable[AnalysisRequest], name: str) -> Column | int:
    """Return a setting as a map lookup on ``corpus_id``, or as a constant if all requests agree, allowing pushdown."""
    value_by_corpus = {
        request.corpus_id: getattr(request, name) for request in requests
    }
    if len(distinct_values := set(value_by_corpus.values())) == 1:
        return distinct_values.pop()
    return F.map_from_arrays(
        F.lit(list(value_by_corpus)), F.lit(list(value_by_corpus.values()))
    )[F.col("corpus_id")]


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
