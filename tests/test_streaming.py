"""Test streaming jobs across micro-batches: corrections, late-arriving rows and batch retries."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from plyworks.operators.skew import SKEW_THRESHOLD_SETTING
from plyworks.runtime.session import configured, create_local_df
from plyworks.schemas import INPUT_TABLES, LONG, STRING, schema
from plyworks.sources.pgn_files import list_files
from plyworks.sources.tables import TableReader
from plyworks.streaming.backfill import backfill
from plyworks.streaming.files import FileIngestion
from plyworks.streaming.moves import BlunderAlerts
from plyworks.streaming.tables import UpsertTable, TotalsTable
from plyworks.streaming.texts import LatestGames, OpeningStats, PlayerSessions
from tests.compare import normalize_rows
from tests.costs import count_shuffled_rows
from tests.odd_tables import (
    BASE_TIMESTAMP,
    make_game_text,
    make_ply_row,
    make_text_rows,
    write_tables,
)


def deliver(job, rows):
    [source_table] = job.FEEDS
    job.deliver(
        create_local_df(job.spark, rows, INPUT_TABLES[source_table]),
        f"{job.folder}/inbox/{source_table}",
    )
    job.watch(f"{job.folder}/inbox", state_partitions=1).awaitTermination()
    return job.result()


def version(day_offset: int, **tags):
    return [
        make_text_rows([make_game_text(Site="x/g", **tags)])[0]
        | {"received_at": BASE_TIMESTAMP + timedelta(days=day_offset)}
    ]


def test_correction_retracts_previous_version_once_on_batch_retry(
    spark, tmp_path, monkeypatch
):
    job = OpeningStats(spark, str(tmp_path))
    assert normalize_rows(deliver(job, version(1, ECO="A00"))) == [
        ("club", "A00", "", 1, 0.0, 0.0, 0.0)
    ]

    def fail_before_checkpoint(games_df, batch_id):
        OpeningStats.apply_batch(job, games_df, batch_id)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "apply_batch", fail_before_checkpoint)
        deliver(job, version(3, ECO="B00", Result="1-0"))
    assert normalize_rows(deliver(job, version(2, ECO="C00"))) == [
        ("club", "B00", "", 1, 1.0, 0.0, 0.0)
    ]


def test_late_arriving_game_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_session_sizes(*start_times):
        texts = [
            make_game_text(
                Site=f"x/{start_time}",
                White="Ann",
                Black=start_time,
                UTCDate="2025.01.01",
                UTCTime=start_time,
            )
            for start_time in start_times
        ]
        sessions_df = deliver(
            PlayerSessions(spark, str(tmp_path)), make_text_rows(texts)
        )
        return [
            session.game_count
            for session in sessions_df.filter("player = 'Ann'").collect()
        ]

    assert ingest_and_get_session_sizes("10:00:00", "11:00:00") == [1, 1]
    assert ingest_and_get_session_sizes("10:30:00", "11:00:00") == [3]


def test_alert_is_deferred_until_previous_ply_arrives(spark, tmp_path):
    job = BlunderAlerts(spark, str(tmp_path))
    blunder = make_ply_row("g", 2, san="f6", eval_cp=320)
    assert deliver(job, [blunder]).isEmpty()
    alerts_df = deliver(job, [blunder, make_ply_row("g", 1, eval_cp=20)])
    assert normalize_rows(alerts_df) == [("club", "g", 2, "black", "f6", 300)]


def test_file_batch_ingestion_is_idempotent(spark, tmp_path):
    landing_dir = Path(tmp_path, "inbox/corpus-club")
    landing_dir.mkdir(parents=True)
    (landing_dir / "club night.pgn").write_text(make_game_text())
    # A deliberately corrupt test file.
    (landing_dir / "2.pgn.zst").write_text("not compressed")
    job = FileIngestion(spark, str(tmp_path))
    for _ in range(2):
        job.ingest_batch(list_files(spark, [str(landing_dir)]), 0)
    assert normalize_rows(job.result().drop("file_id")) == [
        ("club", 1, 2, 0, "unknown")
    ]
    assert normalize_rows(job.read("broken_files").select("file_id")) == [(2,)]


@pytest.mark.parametrize(
    "kind, before_last, final",
    [
        (UpsertTable, [("a", 2), ("b", -1)], [("a", 4), ("b", -1)]),
        (TotalsTable, [("a", 3)], [("a", 7)]),
    ],
)
def test_batch_table_writes_are_idempotent_across_snapshots(
    spark, tmp_path, kind, before_last, final
):
    table = kind(
        spark,
        str(tmp_path),
        schema(name=STRING, amount=LONG),
        ["name"],
        batches_per_snapshot=2,
    )
    batches = [[("a", 1), ("b", 1)], [("a", 2), ("b", -1)], [("a", 4)]]
    for batch_id in (0, 1, 1, 2, 2):
        table.write(spark.createDataFrame(batches[batch_id], table.columns), batch_id)
    assert (normalize_rows(table.read(before=2)), normalize_rows(table.read())) == (
        before_last,
        final,
    )
    assert {Path(file).parent.name[-10:] for file in table.read().inputFiles()} == {
        "1-snapshot",
        "02-changes",
    }


def test_small_backfill_keeps_session_state_partition_count(spark, tmp_path):
    tables = TableReader(spark, write_tables(tmp_path, pgn_texts=version(1)))
    assert (
        backfill(
            LatestGames(spark, str(tmp_path / "job")), tables, deliveries=1
        ).count()
        == 1
    )
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 8


def test_file_stream_preserves_malformed_months_and_reports_hidden_files(
    spark, tmp_path
):
    landing_dir = Path(tmp_path, "inbox/pgn_files/corpus-club")
    landing_dir.mkdir(parents=True)
    for filename in ("1.pgn", "_2.pgn"):
        (landing_dir / filename).write_text(make_game_text(Date=f"2024.{'7' * 300}.01"))
    job = FileIngestion(spark, str(tmp_path))
    job.watch(f"{tmp_path}/inbox").awaitTermination()
    assert normalize_rows(job.result()) == [(1, "club", 1, 2, 0, "2024-" + "7" * 300)]
    assert [Path(file.path).name for file in job.skipped_files().collect()] == [
        "_2.pgn"
    ]


def test_all_alerts_are_emitted_with_skewed_game_id(spark, tmp_path):
    """The skewed game ID has evaluations from 0 to 349 on every ply, so every loss from 300 to 349 occurs."""
    skewed_plies = [
        make_ply_row("?", ply, eval_cp=eval_cp)
        for ply in range(1, 61)
        for eval_cp in range(350)
    ]
    regular_plies = [
        make_ply_row(f"g{game}", ply, eval_cp=400 * (ply == 60))
        for ply in range(1, 61)
        for game in range(700)
    ]
    job = BlunderAlerts(spark, str(tmp_path / "job"))
    alerts_df = backfill(
        job,
        TableReader(spark, write_tables(tmp_path, plies=skewed_plies + regular_plies)),
        deliveries=2,
    )
    expected = [("?", ply, loss) for ply in range(2, 61) for loss in range(300, 350)]
    expected += [(f"g{game}", 60, 400) for game in range(700)]
    assert normalize_rows(
        alerts_df.select("game_id", "ply", "cp_loss")
    ) == normalize_rows(expected)


def test_batch_shuffle_volume_is_bounded_for_non_skewed_games(spark, tmp_path):
    job = BlunderAlerts(spark, str(tmp_path))
    moves = [
        make_ply_row(f"g{game}", ply, eval_cp=400 * (ply == 60))
        for game in range(100)
        for ply in range(1, 61)
    ]
    first_batch_df, second_batch_df = (
        create_local_df(spark, moves[start::2], job.moves.columns) for start in range(2)
    )
    job.apply_batch(first_batch_df, 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(
            spark, lambda: job.apply_batch(second_batch_df, 1)
        ) < 3 * len(moves)
    assert normalize_rows(job.result()) == normalize_rows(
        [("club", f"g{game}", 60, "black", "e4", 400) for game in range(100)]
    )


def test_alerts_are_emitted_once_when_game_id_crosses_skew_threshold(spark, tmp_path):
    job = BlunderAlerts(spark, str(tmp_path))
    with configured(spark, {SKEW_THRESHOLD_SETTING: "3"}):
        for batch_id, batch in enumerate(
            [[(1, 0), (2, 300)], [(2, 300), (2, 400)], [(1, 100), (1, -50)]]
        ):
            moves = [make_ply_row("?", ply, eval_cp=eval_cp) for ply, eval_cp in batch]
            job.apply_batch(create_local_df(spark, moves, job.moves.columns), batch_id)
    assert normalize_rows(job.result().select("cp_loss")) == [
        (300,),
        (350,),
        (400,),
        (450,),
    ]


def test_key_lookup_scans_only_pages_of_matching_buckets(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), schema(name=STRING, amount=LONG), ["name"]
    )
    table.write(
        spark.range(200_000, numPartitions=2).selectExpr(
            "string(id) AS name", "id AS amount"
        ),
        0,
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(
            having=create_local_df(spark, [{"name": "77"}], schema(name=STRING))
        )
        assert matched_df.collect() == [("77", 77)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 4000


def test_superseded_batch_directories_are_deleted(spark, tmp_path):
    table = TotalsTable(
        spark,
        str(tmp_path),
        schema(name=STRING, amount=LONG),
        ["name"],
        batches_per_snapshot=2,
    )
    for batch_id in range(7):
        table.write(
            create_local_df(spark, [{"name": "a", "amount": 1}], table.columns),
            batch_id,
        )
    assert normalize_rows(table.read()) == [("a", 7)]
    assert (
        min(batch_dir.name for batch_dir in tmp_path.iterdir()) == "0000000003-changes"
    )
