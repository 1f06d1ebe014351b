"""Tests for the analysis job, its published metrics and its run log."""

import pyarrow.parquet as pq
import pytest

from plyworks.operators import metrics
from plyworks.operators.skew import SkewedKeys
from plyworks.plans.analysis import (
    ALL_METRICS,
    AnalysisJob,
    AnalysisRequest,
    IncompleteCorpusError,
    UnknownCorpusError,
    select_metrics,
)
from plyworks.runtime.session import create_local_df
from plyworks.schemas import GAMES, PLIES
from plyworks.sinks.corpus_store import CorpusStore
from plyworks.sinks.metric_store import Connector, MetricStore, PublishStats
from plyworks.sinks.run_log import RunLog
from plyworks.sources.tables import TableReader
from tests.compare import assert_same_rows, normalize_rows
from tests.odd_tables import CORPUS_IDS, game_row, make_ply_row


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> CorpusStore:
    store = CorpusStore(spark, str(tmp_path_factory.mktemp("parsed")))
    games = [game_row("g", corpus_id=name) for name in ("north", "south")]
    plies = [
        make_ply_row("g", 1, corpus_id=name, fen_before="p")
        for name in ("north", "south")
    ]
    store.write(
        create_local_df(spark, games, GAMES), create_local_df(spark, plies, PLIES)
    )
    return store


@pytest.fixture
def job(spark, store, tmp_path) -> AnalysisJob:
    return AnalysisJob(
        store, MetricStore(spark, str(tmp_path)), RunLog(spark, str(tmp_path / "runs"))
    )


def counted(df):
    """Return an instrumented DataFrame and an accumulator that counts its rows each time they are computed."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_metric_names_are_parsed_leniently_but_validated_in_requests():
    assert select_metrics(" Tricky,heatmap,OPENINGS ,tricky") == ("openings", "tricky")
    assert {select_metrics(names) for names in (None, "", "ALL", "heatmap")} == {
        ALL_METRICS
    }
    with pytest.raises(ValueError, match="corpus"):
        AnalysisRequest(None)
    with pytest.raises(ValueError, match="heatmap"):
        AnalysisRequest("north", ("heatmap",))


def test_later_request_overwrites_only_its_own_corpus(job):
    thresholds = [("north", 1), ("south", 1), ("north", 2)]
    attempts = job.run_all(
        [
            AnalysisRequest(name, ("positions",), min_reach=min_reach)
            for name, min_reach in thresholds
        ]
    )
    assert [attempt.published["positions"] for attempt in attempts] == [
        PublishStats(1, 1),
        PublishStats(1, 1),
        PublishStats(),
    ]
    for table in job.outputs.collection("positions"), job.outputs.cache("positions"):
        assert normalize_rows(table.read()) == [("south", "p", 1, 1.0, 0.0, 0.0)]


def test_failure_is_logged_then_raised(job):
    with pytest.raises(UnknownCorpusError):
        job.run(AnalysisRequest("west", job_id="nightly"))
    [record] = job.log.read().collect()
    assert record[:4] == ("nightly", "west", "analysis", "failed")
    assert (
        "west" in record.error_text
        and 0 < record.started_at_ms <= record.finished_at_ms
    )


def test_failure_is_isolated_and_resume_retries_only_failed_corpus(job, monkeypatch):
    publish = job.outputs.publish
    requests = [AnalysisRequest(name, ("openings",)) for name in ("north", "south")]

    def fail_for_south(metric, documents, corpus_ids):
        if "south" in corpus_ids:
            raise ConnectionError
        return publish(metric, documents, corpus_ids)

    with monkeypatch.context() as patch:
        patch.setattr(job.outputs, "publish", fail_for_south)
        assert [attempt.record.status for attempt in job.run_all(requests)] == [
            "succeeded",
            "failed",
        ]
    assert [
        attempt and attempt.record.status for _, attempt in job.resume(requests)
    ] == [None, "succeeded"]
    assert [
        (history.attempts, attempt) for history, attempt in job.resume(requests)
    ] == [(1, None), (2, None)]
    assert normalize_rows(
        job.outputs.collection("openings").read().select("corpus_id")
    ) == [("north",), ("south",)]


def test_unreadable_corpus_is_logged_as_failed(spark, job, tmp_path):
    # Create a synthetic, deliberately corrupted data file.
    folder = (
        tmp_path / "damaged/games/corpus_id=west/year_month=2024-06/rating_band=unknown"
    )
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("these are not Parquet bytes")
    job.corpora = CorpusStore(spark, str(tmp_path / "damaged"))
    [attempt] = job.run_all([AnalysisRequest("west")])
    assert attempt.error is not None
    assert normalize_rows(job.log.read().select("job_id", "status")) == [
        ("west", "failed")
    ]


def test_collections_and_run_log_can_be_mirrored_to_any_data_source(
    spark, store, tmp_path
):
    mirror = Connector("json", {"path": f"{tmp_path}/mirror/{{collection}}"})
    job = AnalysisJob(
        store,
        MetricStore(spark, str(tmp_path), mirror),
        RunLog(spark, str(tmp_path / "runs"), mirror),
    )
    for name in ("north", "south"):
        job.run(AnalysisRequest(name, ("summary",)))
    published = job.outputs.collection("summary").read()
    assert_same_rows(
        spark.read.json(f"{tmp_path}/mirror/summary", published.schema), published
    )
    assert published.count() == spark.read.json(f"{tmp_path}/mirror/jobs").count() == 2
    assert not (tmp_path / "cache").exists()


def test_documents_are_stored_in_ranking_order(spark, odd, tmp_path):
    MetricStore(spark, str(tmp_path)).publish(
        "tricky", metrics.tricky_positions(TableReader(spark, odd).plies), CORPUS_IDS
    )
    for table in ("collections", "cache"):
        files = sorted(tmp_path.glob(f"{table}/tricky/corpus_id=plain/part-*"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [
            (row["avg_centipawn_loss"], row["avg_think_time_ms"]) for row in rows
        ]
        assert len(sort_keys) > 50 and sort_keys == sorted(sort_keys, reverse=True)


def test_each_document_is_computed_once(spark, odd, tmp_path):
    documents, rows_computed = counted(
        metrics.opening_stats(TableReader(spark, odd).games)
    )
    metric_store = MetricStore(spark, str(tmp_path))
    metric_store.publish("openings", documents, CORPUS_IDS)
    assert metric_store.collection("openings").read().count() == rows_computed.value > 0


def test_summary_scans_each_table_once(store):
    (games, games_read), (plies, plies_read) = counted(store.games.read()), counted(
        store.plies.read()
    )
    assert (
        len(metrics.corpus_summary(games, plies).collect())
        == games_read.value
        == plies_read.value
        == 2
    )


def test_skewed_keys_are_detected_once_per_request_batch(job, monkeypatch):
    calls, original_find = [], SkewedKeys.find
    monkeypatch.setattr(
        SkewedKeys, "find", lambda *args: calls.append(args) or original_find(*args)
    )
    attempts = job.run_all(
        [AnalysisRequest("north"), AnalysisRequest("south", ("tricky",))]
    )
    assert [attempt.error for attempt in attempts] == [None, None] and len(calls) == 1


def test_per_corpus_mirror_preserves_other_corpora(spark, store, tmp_path):
    metric_store = MetricStore(
        spark,
        str(tmp_path),
        Connector("json", {"path": f"{tmp_path}/{{collection}}/{{corpus}}"}),
    )
    documents = metrics.opening_stats(store.games.read())
    metric_store.publish("openings", documents, ["north", "south"])
    [south_file] = tmp_path.glob("openings/corpus-south/part-*")
    metric_store.publish("openings", documents.limit(0), ["north"])
    assert south_file.exists()
    assert normalize_rows(
        spark.read.json(f"{tmp_path}/openings/*").select("corpus_id")
    ) == [("south",)]


def test_incomplete_corpus_is_rejected_until_rewritten(
    spark, store, job, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    tables = (store.games.read(), store.plies.read().limit(0))
    request = AnalysisRequest("north", ("positions",))
    job.run(request)
    job.corpora = CorpusStore(spark, str(tmp_path / "parsed"))
    job.corpora.write_games(tables[0])
    with pytest.raises(IncompleteCorpusError):
        job.run(request)
    job.corpora.write(*tables)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job.corpora.plies, "take_over", interrupt)
        job.corpora.write(*tables, ["north"])
    attempts = job.run_all([request, AnalysisRequest("south", ("openings",))])
    assert [attempt.record.status for attempt in attempts] == ["failed", "succeeded"]
    assert job.outputs.sizes("positions", ["north"]) == {"north": PublishStats(1, 1)}
    job.corpora.write(*tables, ["north"])
    [(_, attempt)] = job.resume([request])
    assert attempt.published == {"positions": PublishStats()}
