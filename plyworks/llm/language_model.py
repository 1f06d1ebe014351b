"""Train a Kneser-Ney trigram model on a full corpus and use it to score texts.

The model is not pruned, so it grows with the corpus and is never loaded on a single machine. It is stored as a
directory of bounded-size trie shards. N-grams are shuffled to their shard in compressed packets, where they are
counted during training and looked up in the memory-mapped trie during scoring.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plyworks.llm.arrays import run_bounds, sort_with_indices
from plyworks.llm.lexicon import MAX_RANK, Lexicon, Tokens
from plyworks.llm.trigram_trie import STEPS_PER_LOG10, Nodes, Trie
from plyworks.llm.words import select_id_and_text, chunk_batches
from plyworks.runtime.folders import exists, literal, qualify_path
from plyworks.runtime.session import configured
from plyworks.runtime.stores import ArrowFileSystems
from plyworks.runtime.workspace import new_application_dir, scratch_folder

DISCOUNT = 0.75
SHARD_TOKENS = 2**20
MIN_SHARDS = 64

# Assigning a rank saves no space for words with fewer occurrences than this.
_MIN_RANKED_COUNT = 3
_ENTRIES_PER_BATCH = 2**18
_ESCAPE = 2**24 - 1
_PATTERN_COLUMNS = ["before", "middle", "after"]
_COUNT_COLUMNS = ["tokens", "trigrams", "bigrams"]
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "node", *_PATTERN_COLUMNS, *_COUNT_COLUMNS], pa.int64())
    | {"packet": pa.binary()}
)
# Training materializes each step, so its shuffle files can be deleted as soon as the step finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _ModelFiles(NamedTuple):
    """Stores lists of arrays as Arrow IPC files, which allow zero-copy reads without decoding."""

    stores: ArrowFileSystems
    folder: str

    def write(self, name: str, arrays: Iterable[np.ndarray]) -> None:
        row = {
            str(index): pa.LargeListArray.from_arrays([0, len(array)], array)
            for index, array in enumerate(arrays)
        }
        batch = pa.record_batch(row)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        self.stores.write(f"{self.folder}/{name}.arrow", sink.getvalue())

    def read(self, name: str) -> list[np.ndarray]:
        batch = pa.ipc.open_file(
            self.stores.mapped(f"{self.folder}/{name}.arrow")
        ).get_batch(0)
        return [column.values.to_numpy() for column in batch.columns]

    def lexicon(self) -> Lexicon:
        return Lexicon(*self.read("lexicon"))


@dataclass(frozen=True)
class TrigramModel:
    """A persisted model. Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended."""

    files: _ModelFiles

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            _ModelFiles(ArrowFileSystems.of(spark), qualify_path(spark, model_dir))
        )

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        model_dir: str | None = None,
        discount: float = DISCOUNT,
        tokens_per_shard: int = SHARD_TOKENS,
        min_shards: int = MIN_SHARDS,
    ) -> Self:
        """Train on the full text of every row and write the model to a new directory.

        If ``model_dir`` is omitted, the model only lasts for the lifetime of the Spark application.

        Trigrams are interpolated with bigram continuation counts, which are in turn interpolated with add-one
        smoothed unigram frequencies. Null texts are treated as empty, and duplicate rows are counted each time.
        A model trained on an empty DataFrame assigns probability 1 to every token.
        """
        spark = documents.sparkSession
        texts_df = select_id_and_text(documents).select("text")
        if model_dir and exists(spark, model_dir):
            raise FileExistsError(f"{model_dir} exists already")
        model = cls.open(spark, model_dir or new_application_dir(spark, "trigrams"))
        with configured(spark, _SHUFFLE_CLEANUP_CONF), scratch_folder(
            spark, "counts"
        ) as scratch_dir:
            lexicon = _build_lexicon(
                _materialize(_count_words(texts_df), f"{scratch_dir}/words"),
                tokens_per_shard,
                min_shards,
            )
            model.files.write("lexicon", lexicon)
            counts_df = _materialize(
                _count_entries(texts_df, model.files, lexicon.n_shards),
                f"{scratch_dir}/entries",
            )
            _write_tries(counts_df, model.files, discount)
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each ``doc_id``.

        ``score`` is the log10 probability of the full text, accurate to 0.024 per token. ``base_score`` is the
        log10 probability under the add-one smoothed unigram model alone. ``n_known`` counts the tokens seen in
        training. A null or blank text has only the end token. Rows with the same ID, including null, are summed
        as separate texts of one document. Other columns are ignored.
        """
        files = self.files

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = files.lexicon()
            for chunk in chunk_batches(batches):
                yield _build_lookup_requests(
                    lexicon.entries(Tokens.of(chunk["text"])), chunk["doc_id"], lexicon
                )

        def score_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = files.lexicon()
            rows = (
                row
                for batch in batches
                for row in zip(batch["shard"].to_pylist(), *batch.columns[1:])
            )
            for shard, requests in groupby(rows, itemgetter(0)):
                trie = Trie.from_arrays(files.read(f"shard-{shard}"))
                yield from (
                    _score_entries(entries, doc_ids, trie, lexicon)
                    for entries, doc_ids in _batch_packets(requests)
                )

        requests_df = select_id_and_text(documents).mapInArrow(
            build_requests, "shard long, packet binary, doc_ids array<long>"
        )
        # Any task can open any shard, so Spark can split the requests for a skewed shard across partitions.
        rebalanced_df = requests_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        partial_scores_df = rebalanced_df.mapInArrow(
            score_requests,
            "doc_id long, n_tokens long, n_known long, cost long, base_score double",
        )
        return partial_scores_df.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(files.lexicon().n_tokens).cast("long").alias("train_tokens"),
            F.sum("base_score").alias("base_score"),
            (-F.sum("cost") / STEPS_PER_LOG10).alias("score"),
        )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.block.size", 16 * 2**20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_per_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            tokens = Tokens.of(chunk["text"])
            yield pa.record_batch(
                {"word": tokens.hashes, "uses": np.bincount(tokens.ids)}
            )

    return (
        texts_df.mapInArrow(count_per_chunk, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


def _build_lexicon(
    word_counts_df: DataFrame, tokens_per_shard: int, min_shards: int
) -> Lexicon:
    """Build a lexicon that ranks the most frequent words.

    The frequency histogram is safe to collect because n tokens have fewer than sqrt(2n) distinct word frequencies.
    """
    histogram = (
        word_counts_df.groupBy("uses")
        .count()
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    frequencies = histogram["uses"].to_numpy()
    n_words = histogram["count"].to_numpy()
    frequency_cutoff = int(
        frequencies[np.cumsum(n_words) > MAX_RANK].max(initial=_MIN_RANKED_COUNT - 1)
    )
    top_words = word_counts_df.where(F.col("uses") > frequency_cutoff).toArrow()
    n_tokens = int(frequencies @ n_words)
    n_shards = max(math.ceil(n_tokens / tokens_per_shard), min_shards)
    return Lexicon.of(
        top_words["word"].to_numpy(),
        top_words["uses"].to_numpy(),
        n_tokens,
        int(n_words.sum()),
        n_shards,
    )


def _pack(entries: np.ndarray) -> bytes:
    """Compress four rows of integers as three byte planes each, appending the few overflow values as raw int64."""
    planes = (
        np.minimum(entries, _ESCAPE)
        .astype("<u4", order="C")
        .view(np.uint8)
        .reshape(4, -1, 4)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = [
        compressor.compress(planes[row, :, plane].tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for row in range(4)
        for plane in range(3)
    ]
    return b"".join(
        [
            *blocks,
            compressor.flush(),
            entries[entries >= _ESCAPE].astype("<i8").tobytes(),
        ]
    )


def _unpack(packet: pa.BinaryScalar) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    planes = (
        np.frombuffer(decompressor.decompress(packet.as_py()), np.uint8)
        .reshape(4, 3, -1)
        .astype(np.int32)
    )
    entries = (planes[:, 0] | planes[:, 1] << 8 | planes[:, 2] << 16).astype(np.int64)
    entries[entries == _ESCAPE] = np.frombuffer(decompressor.unused_data, "<i8")
    return entries


def _partition_by_shard(
    entries: np.ndarray, lexicon: Lexicon
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition entries by shard, sorted by middle word for better compression and faster lookups."""
    rank_bits = MAX_RANK.bit_length()
    keys, order = sort_with_indices(
        lexicon.shards_of(entries) << rank_bits | np.minimum(entries[1], MAX_RANK)
    )
    shards, entries = keys >> rank_bits, entries.take(order, axis=1)
    return (
        (int(shards[start]), entries[:, start:end])
        for start, end in pairwise(run_bounds(shards))
    )


def _count_entries(texts_df: DataFrame, files: _ModelFiles, n_shards: int) -> DataFrame:
    """Return each shard's packet of distinct entries and its partial counts for nodes shared with other shards.

    Shared nodes are all nodes of split words, plus words whose counts the shard needs but the lexicon doesn't store.
    """

    def build_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = files.lexicon()
        for chunk in chunk_batches(batches):
            entries = pa.table(
                list(lexicon.entries(Tokens.of(chunk["text"]))[:3]), _PATTERN_COLUMNS
            )
            aggregated = entries.group_by(
                _PATTERN_COLUMNS, use_threads=False
            ).aggregate([([], "count_all")])
            entry_counts = np.stack(
                [column.to_numpy() for column in aggregated.columns]
            )
            shards, packets = zip(
                *(
                    (shard, _pack(shard_entries))
                    for shard, shard_entries in _partition_by_shard(
                        entry_counts, lexicon
                    )
                )
            )
            yield pa.record_batch({"shard": shards, "packet": packets})

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def build_batch(n_rows: int, **columns) -> pa.RecordBatch:
            null_columns = {
                field.name: pa.nulls(n_rows, field.type) for field in _COUNTS_SCHEMA
            }
            return pa.record_batch(
                null_columns | columns | {"shard": pa.repeat(key[0], n_rows)},
                schema=_COUNTS_SCHEMA,
            )

        lexicon = files.lexicon()
        nodes = _merge_packets(
            packet for batch in batches for packet in batch["packet"].drop_null()
        )
        yield build_batch(1, packet=[_pack(nodes.spelled())])
        patterns = nodes.patterns()
        is_shared = lexicon.is_split(patterns[1])
        is_shared[nodes.bigrams[~lexicon.is_ranked(nodes.words)[nodes.bigrams]]] = True
        shared_indices = np.flatnonzero(is_shared)
        values = (
            *patterns[:, shared_indices],
            *nodes.tallies(lexicon)[:, shared_indices],
        )
        yield build_batch(
            len(shared_indices),
            node=shared_indices,
            **dict(zip(_PATTERN_COLUMNS + _COUNT_COLUMNS, values)),
        )

    all_shards_df = texts_df.sparkSession.range(n_shards).select("id", F.lit(None))
    packets_df = texts_df.mapInArrow(build_packets, "shard long, packet binary").union(
        all_shards_df
    )
    return packets_df.groupBy("shard").applyInArrow(
        aggregate_shard, from_arrow_schema(_COUNTS_SCHEMA)
    )


def _merge_packets(packets: Iterable[pa.BinaryScalar]) -> Nodes:
    """Aggregate packets incrementally so that memory use scales with distinct entries rather than total entries."""
    buffer = [np.empty((4, 0), np.int64)]
    n_buffered = 0
    merge_threshold = 2 * SHARD_TOKENS
    for entries in map(_unpack, packets):
        buffer.append(entries)
        n_buffered += entries.shape[1]
        if n_buffered > merge_threshold:
            buffer = [Nodes.of(np.concatenate(buffer, axis=1)).spelled()]
            n_buffered = buffer[0].shape[1]
            merge_threshold = max(merge_threshold, 2 * n_buffered)
    buffer = np.concatenate(buffer, axis=1)
    pa.default_memory_pool().release_unused()
    return Nodes.of(buffer)


def _write_tries(counts_df: DataFrame, files: _ModelFiles, discount: float) -> None:
    """Sum the partial counts of shared nodes (at most one row per node and shard) and write each shard's trie."""

    def write_shard(shard_packets: pa.Table, shared_counts: pa.Table) -> pa.Table:
        lexicon = files.lexicon()
        nodes = _merge_packets(shard_packets["packet"])
        counts = nodes.tallies(lexicon)
        counts[:, shared_counts["node"].to_numpy()] = [
            shared_counts[name].to_numpy() for name in _COUNT_COLUMNS
        ]
        files.write(
            f"shard-{shard_packets['shard'][0]}",
            Trie.build(nodes, counts, lexicon, discount).arrays(),
        )
        return shard_packets.select(["shard"])

    totals = (
        F.sum(name).over(Window.partitionBy(*_PATTERN_COLUMNS)).alias(name)
        for name in _COUNT_COLUMNS
    )
    shared_counts_df = counts_df.where("node IS NOT NULL").select(
        F.col("shard").alias("owner"), "node", *totals
    )
    packets_df = counts_df.where("packet IS NOT NULL").select("shard", "packet")
    packets_df.groupBy("shard").cogroup(shared_counts_df.groupBy("owner")).applyInArrow(
        write_shard, "shard long"
    ).count()


def _build_lookup_requests(
    entries: np.ndarray, doc_ids: pa.Array, lexicon: Lexicon
) -> pa.RecordBatch:
    """Build one packet per shard, along with the IDs of only those documents that have entries in it."""
    shards, packets, doc_id_arrays = [], [], []
    for shard, shard_entries in _partition_by_shard(entries, lexicon):
        has_entries = np.bincount(shard_entries[3], minlength=len(doc_ids)) > 0
        shard_entries[3] = (np.cumsum(has_entries) - 1)[shard_entries[3]]
        shards.append(shard)
        packets.append(_pack(shard_entries))
        doc_id_arrays.append(doc_ids.filter(has_entries))
    doc_ids_per_shard = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, doc_id_arrays)]), pa.concat_arrays(doc_id_arrays)
    )
    return pa.record_batch(
        {"shard": shards, "packet": packets, "doc_ids": doc_ids_per_shard}
    )


def _batch_packets(requests: Iterable[tuple]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Combine small packets into larger batches to amortize the cost of each pass over the trie."""
    buffer = []
    doc_id_arrays = []
    n_entries = 0
    n_docs = 0
    for _, packet, doc_ids in requests:
        buffer.append(_unpack(packet))
        buffer[-1][3] += n_docs
        doc_id_arrays.append(doc_ids.values)
        n_entries = n_entries + buffer[-1].shape[1]
        n_docs = n_docs + len(doc_ids)
        if n_entries >= _ENTRIES_PER_BATCH:
            yield np.concatenate(buffer, axis=1), pa.concat_arrays(doc_id_arrays)
            buffer = []
            doc_id_arrays = []
            n_entries = 0
            n_docs = 0
    if buffer:
        yield np.concatenate(buffer, axis=1), pa.concat_arrays(doc_id_arrays)


def _score_entries(
    entries: np.ndarray, doc_ids: pa.Array, trie: Trie, lexicon: Lexicon
) -> pa.RecordBatch:
    """Compute one shard's partial scores for each document.

    Base scores are rounded to multiples of 2^-36 so that their total doesn't depend on summation order.
    """
    is_token, counts, cost = trie.answer(entries[:3], lexicon)
    base_scores = (
        is_token * np.rint(np.log10(lexicon.unigram_chance(counts)) * 2**36) / 2**36
    )
    int_metrics = {
        "n_tokens": is_token,
        "n_known": is_token & (counts > 0),
        "cost": cost,
    }
    sums = {
        name: np.bincount(entries[3], values).astype(np.int64)
        for name, values in int_metrics.items()
    }
    return pa.record_batch(
        {"doc_id": doc_ids, **sums, "base_score": np.bincount(entries[3], base_scores)}
    )
