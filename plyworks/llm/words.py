"""Word tokenization helpers: column expressions, and functions that process Arrow batches inside tasks."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import sizes_to_offsets, slice_by_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A task processes this much text at a time to bound its memory use. A longer text gets its own chunk, unsplit.
CHUNK_BYTES = 4 * 2**20


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps every separator to a space."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


WHITESPACE_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions; a null text becomes empty."""
    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )


def text_or_empty(column_name: str) -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split an array into slices of whole texts, about ``chunk_bytes`` each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` in their ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in chunk_slices(batch["text"], chunk_bytes))
    # Workers are reused, so memory retained by Arrow's pool would add to the next task's NumPy allocations.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split texts on the separators in ``translation_table``, lower-casing A-Z. A null text has no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    joined = b" ".join([b"", *texts.to_pylist(), b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = sizes_to_offsets(ends - starts)
    word_bytes = joined.translate(None, b" ")
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
    )
    encoded = words.dictionary_encode()
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_starts),
    )


def split_unicode_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lower-case runs of letters and digits, in any script. Invalid UTF-8 bytes act as separators."""
    cleaned = pc.replace_substring_regex(
        _sanitize_utf8(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = split_words(cleaned, PUNCTUATION_TABLE)
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return TokenizedTexts(
        lowercased.dictionary, lowercased.indices.to_numpy()[words.ids], words.bounds
    )


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark allows in strings but Arrow's text functions reject."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], texts.type
        )
    return texts
