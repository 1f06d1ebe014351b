"""Toxicity scoring by k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Abuse is a small part of an abusive text, so over the full vocabulary the nearest examples would only share its topic.
Vectors are therefore limited to terms (words and word stems) far more common in toxic examples than in clean ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from plyworks.functions.arrays import prevent_inlining
from plyworks.llm.arrays import run_bounds, sizes_to_offsets
from plyworks.llm.block_max import BlockMaxIndex
from plyworks.llm.simhash import fingerprint
from plyworks.llm.terms import (
    TermCounts,
    Vocabulary,
    count_terms,
    select_discriminative_terms,
)
from plyworks.llm.words import (
    select_id_and_text,
    chunk_slices,
    chunk_batches,
    text_or_empty,
)
from plyworks.runtime.workspace import materialize, scratch_folder

THRESHOLD = 0.5

# The weight of a clean pseudo-neighbour, which keeps a few distant examples from deciding the vote.
_CLEAN_PRIOR_WEIGHT = 0.5
# Cosine similarity ignores magnitude, so it can't distinguish one incidental term from many. A vote is halved when
# the text's vector norm is this fraction of the median norm of the toxic examples.
_HALF_STRENGTH_SHARE = 0.25
_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "toxic": pa.int32(), "cosine": pa.float64()}
)
_SEARCH_RESULT_TYPE = pa.struct(
    {"evidence": pa.list_(_NEIGHBOUR_TYPE), "strength": pa.float64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, and the logistic calibration that converts their vote to a probability."""

    examples: Broadcast
    neighbours: int
    intercept: float
    slope: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` and the nearest neighbours (``evidence``) for each input row.

        The score depends only on the full text. A text with no discriminative terms, including a null or empty one,
        has no neighbours and gets the base toxicity rate of such examples. Other columns are ignored.
        """
        scored = self._judged(select_id_and_text(documents))
        return scored.select(
            "row.doc_id",
            "score",
            F.expr(f"int(score >= {THRESHOLD}) AS predicted"),
            "evidence",
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Keep the rows that score below the threshold, with all their columns. Requires no shuffle."""
        return self._judged(documents).where(F.col("score") < THRESHOLD).select("row.*")

    def _judged(self, documents: DataFrame) -> DataFrame:
        nearest = _find_nearest_neighbours(
            self.examples, text_or_empty("text"), self.neighbours
        )
        with_neighbours = documents.select(
            F.struct("*").alias("row"), prevent_inlining(nearest).alias("found")
        )
        vote = _weighted_vote(F.col("found.evidence"), F.col("found.strength"))
        score = 1 / (1 + F.exp(-self.intercept - self.slope * vote))
        return with_neighbours.select("row", "found.evidence", score.alias("score"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 50_000,
    max_postings: int = 2_000_000,
    max_terms: int = 20_000,
    min_g_statistic: float = 19.5,
    min_ratio: float = 20.0,
) -> ToxicityModel:
    """Index the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1), and calibrate their votes.

    Examples are sampled by hash, up to ``max_examples`` documents and ``max_postings`` document-term pairs, which
    bounds the broadcast size. Near duplicates with the same label are deduplicated. The vocabulary holds up to
    ``max_terms`` of the most discriminative terms that are at least ``min_ratio`` times as common in toxic examples
    as in clean ones and whose G statistic reaches ``min_g_statistic``; the default corresponds to p = 0.00001. A term
    that qualifies only when repeated is counted from that occurrence on.

    Document frequencies are computed over all documents. Null labels and labels with no matching document are
    ignored, and a document with conflicting labels is treated as toxic. Without examples, every text scores 1/3.
    """
    texts = select_id_and_text(documents)
    with scratch_folder(documents.sparkSession, "examples") as folder:
        examples = _sample_examples(texts, labels, max_examples, folder)
        vocabulary = select_discriminative_terms(
            examples, max_terms, min_g_statistic, min_ratio
        )
        index_data = _build_index(
            examples, vocabulary, _compute_idf(texts, vocabulary), max_postings
        )
        broadcast_index = documents.sparkSession.sparkContext.broadcast(index_data)

        with_neighbours = examples.withColumn(
            "found",
            prevent_inlining(
                _find_nearest_neighbours(
                    broadcast_index, F.col("text"), n_neighbours + 1
                )
            ),
        )
        leave_one_out = F.expr(
            f"slice(filter(found.evidence, other -> other.doc_id != doc_id), 1, {n_neighbours})"
        )
        votes = (
            with_neighbours.groupBy(
                F.round(_weighted_vote(leave_one_out, F.col("found.strength")), 3),
                "toxic",
            )
            .count()
            .collect()
        )
    return ToxicityModel(
        broadcast_index,
        n_neighbours,
        *_calibrate(*np.array(sorted(votes), float).reshape(-1, 3).T),
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, folder: str
) -> DataFrame:
    """Sample and deduplicate (``doc_id``, ``text``, ``toxic``) rows. Copies would make their words look significant."""
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("max(int(int(toxic) != 0)) AS toxic")
    )
    matched_labels = doc_labels.join(
        texts.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = materialize(
        labelled.withColumn("mark", fingerprint(F.col("text"))), folder
    )
    bands = F.posexplode(
        F.expr("transform(array(0, 21, 42), bit -> shiftright(mark, bit) & 2097151)")
    )
    buckets = sample.select("doc_id", "toxic", bands).groupBy("toxic", "pos", "col")
    bucket_min_ids = buckets.agg(F.min("doc_id").alias("doc_id"))
    deduplicated_ids = materialize(
        bucket_min_ids.groupBy("doc_id").count().where("count >= 3").select("doc_id")
    )
    return sample.join(F.broadcast(deduplicated_ids), "doc_id").drop("mark")


def _compute_idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all texts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.terms) + 1, np.int64)
        for chunk in chunk_batches(batches):
            counts += np.bincount(
                count_terms(chunk["text"], vocabulary).terms, minlength=len(counts)
            )
            counts[-1] += len(chunk)
        yield pa.record_batch({"term": np.arange(len(counts)), "texts": counts})

    totals = np.zeros(len(vocabulary.terms) + 1)
    for term, count in (
        texts.mapInArrow(count_partition, "term long, texts long")
        .groupBy("term")
        .sum("texts")
        .collect()
    ):
        totals[term] = count
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _build_index(
    examples: DataFrame, vocabulary: Vocabulary, idf: np.ndarray, max_postings: int
) -> dict:
    """Build the search index as plain arrays. Examples are sorted by their terms to keep block bounds tight."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            term_counts = count_terms(chunk["text"], vocabulary)
            offsets = np.searchsorted(term_counts.texts, np.arange(len(chunk) + 1))
            terms, counts = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (term_counts.terms, term_counts.counts)
            )
            yield chunk.select(["doc_id", "toxic"]).append_column(
                "terms", terms
            ).append_column("counts", counts)

    vectors = examples.mapInArrow(
        vectorize, "doc_id long, toxic int, terms array<long>, counts array<long>"
    )
    cumulative_postings = F.sum(F.size("terms")).over(
        Window.orderBy(F.xxhash64("doc_id"))
    )
    within_limit = (
        vectors.where("size(terms) > 0")
        .distinct()
        .withColumn("so_far", cumulative_postings)
        .where(f"so_far <= {max_postings}")
    )
    table = within_limit.orderBy("terms", "counts", F.xxhash64("doc_id")).toArrow()
    text_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
    )
    terms, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    term_counts = TermCounts(vocabulary.terms, text_indices, terms, counts)
    index = BlockMaxIndex.build(
        text_indices,
        term_counts.terms,
        term_counts.unit_weights(idf),
        len(vocabulary.terms),
    )
    labels = {name: table[name].to_numpy() for name in ("doc_id", "toxic")}
    toxic_norms = term_counts.lengths(idf)[labels["toxic"] == 1]
    half_strength = _HALF_STRENGTH_SHARE * (
        np.median(toxic_norms) if len(toxic_norms) else 1
    )
    weighting = {
        "vocabulary": tuple(vocabulary),
        "idf": idf,
        "half_strength": half_strength,
    }
    return labels | weighting | {"index": tuple(index)}


def _find_nearest_neighbours(
    broadcast_index: Broadcast, text: Column, n_neighbours: int
) -> Column:
    """Return a text's nearest examples as ``evidence`` (``doc_id``, ``toxic``, ``cosine``), and its ``strength``."""

    def search(texts: pa.Array) -> pa.Array:
        index_data = broadcast_index.value
        index = BlockMaxIndex(*index_data["index"])
        sizes = np.zeros(len(texts), np.int64)
        results = [(np.empty(0, np.int64), np.empty(0))]
        norms = np.zeros(len(texts))
        for chunk in chunk_slices(texts):
            term_counts = count_terms(
                texts[chunk], Vocabulary(*index_data["vocabulary"])
            )
            weights = term_counts.unit_weights(index_data["idf"])
            bounds = run_bounds(term_counts.texts)
            norms[chunk] = term_counts.lengths(
                index_data["idf"], chunk.stop - chunk.start
            )
            for start, end in zip(bounds, bounds[1:]):
                results.append(
                    index.nearest(
                        term_counts.terms[start:end], weights[start:end], n_neighbours
                    )
                )
                sizes[chunk.start + term_counts.texts[start]] = len(results[-1][0])
        neighbour_indices, cosines = map(np.concatenate, zip(*results))
        fields = (
            index_data["doc_id"][neighbour_indices],
            index_data["toxic"][neighbour_indices],
            cosines,
        )
        neighbours = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes),
            pa.StructArray.from_arrays(fields, type=_NEIGHBOUR_TYPE),
        )
        strengths = norms**2 / (norms**2 + index_data["half_strength"] ** 2)
        return pa.StructArray.from_arrays(
            [neighbours, strengths], type=_SEARCH_RESULT_TYPE
        )

    return F.arrow_udf(search, from_arrow_type(_SEARCH_RESULT_TYPE))(text)


def _weighted_vote(neighbours: Column, strength: Column) -> Column:
    """Return the toxic neighbours' vote share, weighted by squared cosine similarity and scaled by ``strength``."""
    toxic_weight = F.aggregate(
        neighbours, F.lit(0.0), lambda acc, x: acc + x["toxic"] * x["cosine"] ** 2
    )
    total_weight = F.aggregate(
        neighbours, F.lit(_CLEAN_PRIOR_WEIGHT), lambda acc, x: acc + x["cosine"] ** 2
    )
    return strength * toxic_weight / total_weight


def _calibrate(
    votes: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to the leave-one-out votes plus one clean pseudo-example. Return the intercept and slope."""
    votes = np.append(votes, 0)
    toxic = np.append(toxic, 0)
    counts = np.append(counts, 1)
    n_toxic = counts @ toxic
    n_clean = counts @ (1 - toxic)
    targets = np.where(toxic == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(200):
        scores = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (
            features.T * counts * scores * (1 - scores)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - scores)))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
