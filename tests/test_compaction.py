"""Tests that compaction reduces the file count and preserves rows, even when interrupted."""

from functools import partial

import pytest

from plyworks.plans import compaction
from plyworks.plans.compaction import compact_table, list_data_files
from tests.compare import normalize_rows
from tests.costs import measure_peak_task_bytes


def append(spark, table_path: str, start_id: int, count: int = 10) -> None:
    band_expr = "if(id % 2 = 0, '2400+', 'a b/%') AS band"
    df = spark.range(start_id, start_id + count, numPartitions=2).selectExpr(
        "*", band_expr
    )
    df.write.mode("append").partitionBy("band").parquet(table_path)


def ids(spark, table_path: str) -> list[int]:
    return sorted(row.id for row in spark.read.parquet(table_path).collect())


def test_compacts_to_one_file_per_partition_and_is_idempotent(spark, tmp_path):
    table_path = str(tmp_path)
    append(spark, table_path, 0)
    rows_before = normalize_rows(spark.read.parquet(table_path))
    assert compact_table(spark, table_path) == 2
    files = list_data_files(spark, table_path)
    assert (
        len(files) == 2
        and normalize_rows(spark.read.parquet(table_path)) == rows_before
    )
    assert (
        compact_table(spark, table_path) == 0
        and list_data_files(spark, table_path) == files
    )
    append(spark, table_path, 10, count=1)
    assert compact_table(spark, table_path) == 1 and ids(spark, table_path) == list(
        range(11)
    )


def test_splits_oversized_files_to_target_size(spark, tmp_path):
    append(spark, str(tmp_path), 0, count=400_000)
    compact_table(spark, str(tmp_path), target_bytes=100_000)
    assert (
        25_000 < min(sizes := list_data_files(spark, str(tmp_path)).values())
        and max(sizes) <= 200_000
    )
    assert spark.read.parquet(str(tmp_path)).count() == 400_000


def test_task_memory_does_not_grow_with_partition_size(spark, tmp_path):
    def measure_peak_memory(row_count: int) -> int:
        table_path = str(tmp_path / str(row_count))
        df = spark.range(row_count, numPartitions=4).selectExpr(
            "id", "repeat('x', 1000) AS text", "'2400+' AS band"
        )
        df.write.partitionBy("band").parquet(table_path)
        peak_bytes = measure_peak_task_bytes(
            spark, partial(compact_table, spark, table_path)
        )
        assert (
            len(list_data_files(spark, table_path)) == 1
            and spark.read.parquet(table_path).count() == row_count
        )
        return peak_bytes

    assert measure_peak_memory(200_000) < measure_peak_memory(2000) + 2**20


@pytest.mark.parametrize("step", ["overwrite_with_nothing", "rename"])
def test_append_after_interruption_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, step
):
    def interrupt(*_):
        raise InterruptedError

    table_path = str(tmp_path)
    append(spark, table_path, 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, step, interrupt)
        compact_table(spark, table_path)
    append(spark, table_path, 10)
    compact_table(spark, table_path)
    assert (
        ids(spark, table_path) == list(range(20))
        and len(list_data_files(spark, table_path)) == 2
    )


def test_merges_all_micro_batches_except_latest(spark, tmp_path):
    for batch_id in (9, 10, 11):
        append(spark, f"{tmp_path}/batch_id={batch_id}", 10 * batch_id)
    compact_table(spark, str(tmp_path))
    batch_dirs = sorted(
        path.partition("/")[0] for path in list_data_files(spark, str(tmp_path))
    )
    assert batch_dirs == ["batch_id=11"] * 4 + ["batch_id=9"] * 2
    assert (
        ids(spark, str(tmp_path)) == list(range(90, 120))
        and len(list(tmp_path.glob("batch*/_SUCCESS"))) == 3
    )
