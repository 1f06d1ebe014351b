"""Test that larger inputs increase task count rather than task size, even with few shuffle partitions configured."""

from contextlib import ExitStack
from functools import partial

import pyarrow.parquet as pq
import pytest

from plyworks.plans.analysis import AnalysisJob, AnalysisRequest
from plyworks.plans.position_totals import PositionTotals
from plyworks.runtime import sizing
from plyworks.runtime.session import (
    ALWAYS_LARGE_SETTING,
    configured,
    create_local_df,
    get_shuffle_partitions,
)
from plyworks.schemas import GAMES, PLIES
from plyworks.sinks.corpus_store import CORPUS_PARTITION_COLUMNS, CorpusStore
from plyworks.sinks.metric_store import MetricStore, PublishStats
from plyworks.sinks.run_log import RunLog
from tests.costs import measure_peak_task_bytes
from tests.odd_tables import game_row

FEW_PLIES, MANY_PLIES = 25_000, 150_000


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory) -> dict[int, CorpusStore]:
    """Return a small and a large corpus store, keyed by ply count, with 50 plies per game and unique positions."""
    # A synthetic 1 KB position that compresses poorly, so relatively few plies exceed the target task size.
    position_expr = " || ".join(f"sha2('{prefix}' || id, 512)" for prefix in "abcdefgh")
    column_exprs = [
        "'club'",
        "string(id DIV 50)",
        "int(id % 50 + 1)",
        "'white'",
        "'e4'",
        "''",
        position_expr,
        "0",
        "0",
    ]

    def create_store(ply_count: int) -> CorpusStore:
        games_df = create_local_df(
            spark, [game_row(str(i)) for i in range(ply_count // 50)], GAMES
        )
        store = CorpusStore(
            spark, str(tmp_path_factory.mktemp("parsed")), CORPUS_PARTITION_COLUMNS
        )
        store.write(
            games_df,
            spark.range(ply_count).selectExpr(*column_exprs).toDF(*PLIES.names),
        )
        return store

    return {ply_count: create_store(ply_count) for ply_count in (FEW_PLIES, MANY_PLIES)}


@pytest.fixture(autouse=True)
def narrow_session(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def test_position_publishing_task_memory_is_bounded(spark, stores, tmp_path):
    def measure_peak_memory(ply_count: int) -> int:
        job = AnalysisJob(
            stores[ply_count],
            MetricStore(spark, str(tmp_path)),
            RunLog(spark, f"{tmp_path}/runs"),
        )
        peak_bytes = measure_peak_task_bytes(
            spark, partial(job.run, AnalysisRequest("club", ("openings", "positions")))
        )
        assert job.outputs.sizes("positions", ["club"]) == {
            "club": PublishStats(ply_count, ply_count)
        }
        return peak_bytes

    assert measure_peak_memory(FEW_PLIES) * 1.5 > measure_peak_memory(MANY_PLIES)
    files = sorted(tmp_path.glob("collections/positions/corpus_id=club/part-*"))
    positions_per_file = [
        pq.ParquetFile(file).read()["normalized_fen"].to_pylist() for file in files
    ]
    file_bounds = [
        agg_fn(positions) for positions in positions_per_file for agg_fn in (min, max)
    ]
    assert len(files) > 1 and file_bounds == sorted(file_bounds)


def test_position_totals_task_memory_is_bounded(spark, stores, tmp_path):
    def measure_peak_memory(ply_count: int) -> int:
        totals = PositionTotals(spark, f"{tmp_path}/{ply_count}")
        store = stores[ply_count]
        peak_bytes = measure_peak_task_bytes(
            spark, partial(totals.add, store.games.read(), store.plies.read(), ["club"])
        )
        assert totals.read().count() == ply_count
        return peak_bytes

    assert measure_peak_memory(FEW_PLIES) * 1.5 > measure_peak_memory(MANY_PLIES)


@pytest.mark.parametrize(
    "first, second", [(FEW_PLIES, MANY_PLIES), (MANY_PLIES, FEW_PLIES)]
)
def test_overlapping_contexts_keep_highest_partition_count_until_last_exit(
    spark, stores, first, second
):
    original_settings = spark.conf.getAll
    with pytest.raises(
        InterruptedError
    ), ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(sizing.tasks_sized_for(stores[first].plies.read()))
        second_stack.enter_context(sizing.tasks_sized_for(stores[second].plies.read()))
        first_stack.close()
        assert (
            get_shuffle_partitions(spark)
            == sizing.estimate_task_count(stores[MANY_PLIES].plies.read())
            > 2
        )
        raise InterruptedError
    assert spark.conf.getAll == original_settings


def test_small_input_leaves_settings_unchanged(spark, stores):
    original_settings = spark.conf.getAll
    with sizing.tasks_sized_for(stores[FEW_PLIES].games.read()):
        assert spark.conf.getAll == original_settings


def test_sizing_overrides_only_coarser_partition_settings(spark, stores):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    partition_count_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with configured(
        spark, {split_size_key: "1m", partition_count_key: "500"}
    ), sizing.tasks_sized_for(stores[MANY_PLIES].plies.read()):
        assert (
            spark.conf.get(split_size_key),
            spark.conf.get(partition_count_key),
        ) == (str(2**20), "500")
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
            sizing.TASK_BYTES
        )


def test_task_count_is_bounded_for_unknown_and_very_large_input_sizes(
    spark, stores, monkeypatch
):
    plies_df = stores[FEW_PLIES].plies.read()
    assert (
        sizing.estimate_task_count(
            spark.sparkContext.parallelize([(1,)]).toDF("id int")
        )
        == 1
    )
    with configured(spark, {ALWAYS_LARGE_SETTING: "true"}):
        assert sizing.estimate_task_count(plies_df) == 2
    monkeypatch.setattr(sizing, "TASK_BYTES", 1)
    monkeypatch.setattr(sizing, "MAX_TASKS", 100)
    assert sizing.estimate_task_count(plies_df) == 100
