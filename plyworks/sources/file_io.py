"""Byte-level file I/O on executors. Memory use is bounded by the largest game, regardless of file size.

Spark's text reader supports only one record separator and cannot report which file is corrupt. PGN files mix
three line-ending styles and are often truncated, so tasks read the raw bytes here and leave parsing to Spark.
"""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark import cloudpickle

from plyworks.runtime.stores import ArrowFileSystems

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPRESSED_SUFFIX = ".zst"
BLOCK_BYTES = 2**18

# Each game must fit in one row. A file with a larger gap between game boundaries is reported as corrupt.
MAX_GAME_BYTES = 2**26

# A game starts at an Event tag that follows a blank line, in any mix of LF, CRLF and CR.
_EVENT = b"[Event "
_EVENT_TAG_PREFIX = (b"\n\n", b"\n\r", b"\r\r", b"\n\r\n", b"\r\r\n")
_BLANK_LINE_SEPARATORS = max(map(len, _EVENT_TAG_PREFIX))

# Four bytes of zstd can expand to 128 KiB, so this input size caps each decompress call at 16 MiB of output.
_DECOMPRESS_INPUT_BYTES = 2**9
_MAX_WINDOW_BYTES = 2**31
_BATCH_BYTES = 2**23


class _GameTooLargeError(ValueError):
    pass


def _find_game_start(data: bytes | bytearray, offset: int) -> int:
    """Return the index of the first game starting at or after ``offset``, or -1 if there is none."""
    index = data.find(_EVENT, offset)
    while index >= 0 and not data.endswith(_EVENT_TAG_PREFIX, 0, index):
        index = data.find(_EVENT, index + 1)
    return index


def _seek_game(file: pa.NativeFile, start: int, stop: int) -> int:
    """Return the offset of the first game starting in ``[start, stop)`` of an uncompressed file, else ``stop``."""
    for offset in range(start, stop, BLOCK_BYTES):
        lookbehind = min(offset, _BLANK_LINE_SEPARATORS)
        index = _find_game_start(
            file.read_at(lookbehind + BLOCK_BYTES + len(_EVENT), offset - lookbehind),
            lookbehind,
        )
        if index >= 0:
            return min(offset - lookbehind + index, stop)
    return stop


def _read_uncompressed_chunks(
    file: pa.NativeFile, share: int, shares: int
) -> Iterator[bytes]:
    """Yield the bytes of the games that start in split ``share`` of ``shares`` equal-sized splits.

    The last game is read in full, even if it crosses the split boundary.
    """
    start, stop = (
        file.size() * split_index // shares for split_index in (share, share + 1)
    )
    aligned_start = _seek_game(file, start, stop) if start else 0
    aligned_stop = (
        _seek_game(file, stop, file.size()) if aligned_start < stop else aligned_start
    )
    for offset in range(aligned_start, aligned_stop, BLOCK_BYTES):
        yield file.read_at(min(BLOCK_BYTES, aligned_stop - offset), offset)


def decompressed_chunks(file: pa.NativeFile) -> Iterator[bytes]:
    """Decompress all zstd frames in chunks of at most ``BLOCK_BYTES``. Raise ``ZstdError`` on a truncated frame."""
    decompressor = zstandard.ZstdDecompressor(max_window_size=_MAX_WINDOW_BYTES)
    frame_decoder = None
    while compressed := file.read(_BATCH_BYTES):
        for offset in range(0, len(compressed), _DECOMPRESS_INPUT_BYTES):
            data = compressed[offset : offset + _DECOMPRESS_INPUT_BYTES]
            while data:
                frame_decoder = frame_decoder or decompressor.decompressobj()
                decompressed = frame_decoder.decompress(data)
                for start in range(0, len(decompressed), BLOCK_BYTES):
                    yield decompressed[start : start + BLOCK_BYTES]
                data, frame_decoder = (
                    (frame_decoder.unused_data, None)
                    if frame_decoder.eof
                    else (b"", frame_decoder)
                )
    if frame_decoder:
        raise zstandard.ZstdError("the file ends in the middle of a frame")


def _align_chunks_to_games(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Regroup a byte stream into blocks of about ``BLOCK_BYTES``, split only at game boundaries."""
    buffer = bytearray()
    for chunk in chunks:
        search_start = len(buffer) - len(_EVENT)
        buffer += chunk
        while (
            boundary := _find_game_start(buffer, max(search_start, BLOCK_BYTES))
        ) >= 0:
            yield bytes(buffer[:boundary])
            del buffer[:boundary]
            search_start = 0
        if len(buffer) > BLOCK_BYTES + MAX_GAME_BYTES:
            raise _GameTooLargeError(
                f"no new game starts within {MAX_GAME_BYTES} bytes"
            )
    if buffer:
        yield bytes(buffer)


def _read_split(
    stores: ArrowFileSystems, path: str, share: int, shares: int
) -> Iterator[dict]:
    """Yield blocks from an uncompressed split or a whole compressed file, then an error row if it is corrupt."""
    file_system, file_path = stores.locate(path)
    with file_system.open_input_file(file_path) as file:
        chunks = (
            decompressed_chunks(file)
            if path.endswith(COMPRESSED_SUFFIX)
            else _read_uncompressed_chunks(file, share, shares)
        )
        try:
            yield from (
                {"path": path, "block": block}
                for block in _align_chunks_to_games(chunks)
            )
        except (zstandard.ZstdError, _GameTooLargeError) as error:
            yield {"path": path, "error": str(error)}


def read_blocks(
    stores: ArrowFileSystems, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read ``(path, share, shares)`` splits into ``(path, block, error)`` rows. File system errors propagate."""
    schema = pa.schema(
        {"path": pa.string(), "block": pa.binary(), "error": pa.string()}
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for split in batch.to_pylist():
            for row in _read_split(stores, **split):
                rows.append(row)
                buffered_bytes += sum(map(len, row.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def write_files(
    stores: ArrowFileSystems, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Atomically write each ``(path, payload)`` row as a file."""
    for batch in batches:
        for path, payload in zip(batch["path"].to_pylist(), batch["payload"]):
            stores.write(path, payload.as_buffer())
        yield batch.select(["path"])
