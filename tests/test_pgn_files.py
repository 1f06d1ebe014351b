"""Test PGN reading on synthetic files: compression, line endings, encodings, byte ranges and corruption."""

import random
import tracemalloc

import pyarrow as pa
import pytest
import zstandard

from plyworks.queries import parsing
from plyworks.runtime.folders import qualify_path
from plyworks.runtime.stores import ArrowFileSystems
from plyworks.sources import file_io, pgn_files
from tests import slow_files
from tests.compare import assert_same_rows, read_table
from tests.odd_tables import make_game_text


def stage_raw_files(spark, folder, **options):
    return pgn_files.stage_blocks(
        pgn_files.list_files(spark, [str(folder / "raw")]),
        str(folder / "staged"),
        **options,
    )


def write_raw_files(folder, **files):
    (folder / "raw").mkdir()
    for name, content in files.items():
        (folder / "raw" / name.replace("_", ".")).write_bytes(content)


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_scan_returns_game_texts_and_records_corrupt_files(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    expected = [
        (text["file_id"], text["pgn"]) for text in slow_files.scan_game_texts(folder)
    ]
    assert_same_rows(parsing.scan_pgn_files(spark, folder, str(tmp_path)), expected)

    compressed = [
        file
        for file in read_table(folder, "pgn_files").to_pylist()
        if file["object_key"].endswith(".zst")
    ]
    corrupt_ids = [
        (file["file_id"],)
        for file in compressed
        if slow_files.decompress(file["payload"]) is None
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "broken_files")).select("file_id"),
        corrupt_ids,
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 10**6])
def test_reads_each_game_once_for_any_byte_range_size(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    content = "".join(
        rng.choices(["\n", "\r", "\r\n", "[Event ", "[Event ", "é", "1. e4"], k=500)
    ).encode()
    write_raw_files(tmp_path, games_pgn=content)
    texts = pgn_files.split_into_games(
        stage_raw_files(spark, tmp_path, range_bytes=range_bytes)
    )
    assert_same_rows(
        texts.select("pgn"),
        [(text,) for text in slow_files.split_at_event_tags(content)],
    )


def test_large_files_are_split_into_blocks_at_game_boundaries(spark, tmp_path):
    games = [
        make_game_text(Note=random.Random(seed).randbytes(900).hex())
        for seed in range(1500)
    ]
    games[700] = make_game_text("1. e4 { " + "long " * file_io.BLOCK_BYTES + "}")
    content = "\n\n".join(games).replace("\n", "\r\n").encode()
    write_raw_files(
        tmp_path, plain_pgn=content, packed_pgn_zst=zstandard.compress(content)
    )
    blocks = stage_raw_files(spark, tmp_path, range_bytes=2 * file_io.BLOCK_BYTES + 1)
    assert blocks.filter(f"length(block) > {2 * file_io.BLOCK_BYTES}").count() == 2
    assert_same_rows(
        pgn_files.split_into_games(blocks).select("pgn"),
        [(game,) for game in games * 2],
    )


def test_truncated_compressed_file_yields_no_games(spark, tmp_path):
    content = "\n\n".join(make_game_text(Round=str(i)) for i in range(30_000)).encode()
    write_raw_files(
        tmp_path,
        cut_pgn_zst=zstandard.compress(content)[:-1],
        fine_pgn=make_game_text().encode(),
    )
    blocks = stage_raw_files(spark, tmp_path, range_bytes=1000)
    assert_same_rows(
        pgn_files.split_into_games(blocks).select("pgn"), [(make_game_text(),)]
    )
    assert_same_rows(
        pgn_files.broken_files(blocks).select("path"),
        [(qualify_path(spark, f"{tmp_path}/raw/cut.pgn.zst"),)],
    )


def test_large_compressed_file_is_read_by_single_task(spark, tmp_path, monkeypatch):
    write_raw_files(
        tmp_path,
        dump_pgn_zst=zstandard.compress(
            make_game_text(Note=random.Random(0).randbytes(9000).hex()).encode()
        ),
    )
    task_count = spark.sparkContext.accumulator(0)
    read_blocks = file_io.read_blocks

    def spy_read_blocks(filesystems, batches):
        for batch in batches:
            task_count.add(len(batch))
            yield from read_blocks(filesystems, [batch])

    monkeypatch.setattr(pgn_files, "read_blocks", spy_read_blocks)
    assert (
        pgn_files.split_into_games(
            stage_raw_files(spark, tmp_path, range_bytes=100)
        ).count()
        == task_count.value
        == 1
    )


def test_task_decompresses_once_with_bounded_memory(tmp_path, monkeypatch):
    with zstandard.open(tmp_path / "endless.zst", "wb") as file:
        for _ in range(1024):
            file.write(b" " * 2**20)
    calls = []
    decompress = file_io.decompressed_chunks
    monkeypatch.setattr(
        file_io,
        "decompressed_chunks",
        lambda file: calls.append(file) or decompress(file),
    )
    monkeypatch.setattr(file_io, "MAX_GAME_BYTES", 2**22)
    input_split = pa.record_batch(
        {"path": [f"file:{tmp_path}/endless.zst"], "share": [0], "shares": [1]}
    )
    tracemalloc.start()
    chunk_sizes = list(map(len, decompress(pa.OSFile(str(tmp_path / "endless.zst")))))
    [batch] = file_io.read_blocks(ArrowFileSystems({}), [input_split])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (sum(chunk_sizes), max(chunk_sizes), len(calls)) == (
        2**30,
        file_io.BLOCK_BYTES,
        1,
    ) and peak_bytes < 2**26
    assert batch["error"].to_pylist() == ["no new game starts within 4194304 bytes"]


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_blobs_are_split_where_tag_line_follows_movetext(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = []
    for file in read_table(folder, "pgn_files").to_pylist():
        if not file["object_key"].endswith(".zst"):
            lines = slow_files.decode(file["payload"]).split("\n")
            nonblank = [
                i for i, line in enumerate(lines) if line.strip(slow_files.TRIM_CHARS)
            ]
            boundaries = [
                curr
                for prev, curr in zip(nonblank, nonblank[1:])
                if lines[curr][0] == "[" != lines[prev][0]
            ]
            texts = [
                "\n".join(lines[start:stop]).strip(slow_files.TRIM_CHARS)
                for start, stop in zip([0, *boundaries], [*boundaries, None])
            ]
            expected += [
                (file["file_id"], i, text)
                for i, text in enumerate(filter(None, texts), 1)
            ]
    assert_same_rows(parsing.split_pgn_blobs(spark, folder), expected)
