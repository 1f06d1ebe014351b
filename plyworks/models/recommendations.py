"""Recommend openings that a player has not played but that perform well for players with a similar repertoire.

Uses item-based collaborative filtering (Sarwar et al., WWW 2001). There are only 500 ECO codes, so the model is
a single 500 by 500 similarity matrix regardless of the number of players.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.results import score
from plyworks.functions.text import trimmed
from plyworks.operators.parsing import get_latest_versions, parse_games
from plyworks.operators.players import unpivot_players
from plyworks.runtime.workspace import materialize

ECO_CODES = [f"{volume}{number:02}" for volume in "ABCDE" for number in range(100)]

_ECO_INDEX_EXPR = "(ascii(eco) - ascii('A')) * 100 + try_cast(right(eco, 2) AS int)"

_MatrixBatches = Iterator[tuple[pa.Array, np.ndarray]]


def build_repertoires(game_texts: DataFrame) -> DataFrame:
    """Return each player's opening ``codes``, as indexes into ``ECO_CODES``, and the matching ``affinities``.

    Affinity increases with the game count and the average score, which is smoothed with a prior of one draw.
    ECO codes are trimmed and upper-cased before matching.
    """
    games = get_latest_versions(
        parse_games(game_texts), "white", "black", "result", "eco"
    )
    player_games = unpivot_players(
        games.withColumn("eco", F.upper(trimmed("eco"))).filter(
            F.col("eco").rlike(r"\A[A-E][0-9]{2}\z")
        )
    )
    opening_stats = player_games.groupBy(
        "player", F.expr(f"{_ECO_INDEX_EXPR} AS code")
    ).agg(
        F.expr("count(*) AS games"),
        F.sum(score(F.col("result"), F.col("as_white"))).alias("points"),
    )
    entry_expr = (
        "struct(code, log1p(games) * (0.5 + (points + 0.5) / (games + 1)) AS affinity)"
    )
    repertoires = opening_stats.groupBy("player").agg(
        F.expr(f"collect_list({entry_expr}) AS entries")
    )
    return repertoires.selectExpr(
        "player", "entries.code AS codes", "entries.affinity AS affinities"
    )


def _map_affinity_batches(
    repertoires: DataFrame,
    func: Callable[[_MatrixBatches], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of ``(players, dense affinity matrix)`` batches."""
    num_codes = len(ECO_CODES)

    def to_dense_matrices(batches: Iterable[pa.RecordBatch]) -> _MatrixBatches:
        for batch in batches:
            codes = batch["codes"]
            matrix = np.zeros((len(batch), num_codes))
            matrix[
                codes.value_parent_indices().to_numpy(), codes.flatten().to_numpy()
            ] = batch["affinities"].flatten()
            yield batch["player"], matrix

    return repertoires.mapInArrow(
        lambda batches: func(to_dense_matrices(batches)), schema
    )


def fit(repertoires: DataFrame, shrinkage: float = 5.0) -> np.ndarray:
    """Compute pairwise cosine similarity between ECO codes from player affinities, with shrinkage for low support."""
    num_codes = len(ECO_CODES)

    def compute_partial_gram(matrices: _MatrixBatches) -> Iterator[pa.RecordBatch]:
        gram = sum(
            (matrix.T @ matrix for _, matrix in matrices),
            np.zeros((num_codes, num_codes)),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(gram), "product": gram[gram != 0]}
        )

    partial_sums = _map_affinity_batches(
        repertoires, compute_partial_gram, "cell long, product double"
    )
    flat_indices, sums = partial_sums.groupBy("cell").sum("product").toArrow().columns
    gram = np.zeros((num_codes, num_codes))
    gram.flat[flat_indices.to_numpy()] = sums.to_numpy()
    norms = np.sqrt(gram.diagonal())
    return gram / (np.outer(norms, norms) + shrinkage)


def recommend(
    similarities: np.ndarray, repertoires: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each player's ``top_n`` unplayed openings, ranked by ``place``.

    ``because_of`` is the opening in the player's repertoire that contributes most to the score.
    """
    broadcast_similarities = repertoires.sparkSession.sparkContext.broadcast(
        similarities
    )
    eco_codes = pa.array(ECO_CODES)

    def select_top_openings(matrices: _MatrixBatches) -> Iterator[pa.RecordBatch]:
        for players, matrix in matrices:
            scores = np.where(
                matrix > 0, 0, matrix @ broadcast_similarities.value
            ).round(12)
            top_indices = np.argsort(-scores, kind="stable")[:, :top_n]
            player_idx, rank_idx = np.nonzero(
                np.take_along_axis(scores, top_indices, axis=1) > 0
            )
            eco_idx = top_indices[player_idx, rank_idx]
            contributor_idx = (
                matrix[player_idx] * broadcast_similarities.value.T[eco_idx]
            ).argmax(axis=1)
            yield pa.record_batch(
                {
                    "player": players.take(player_idx),
                    "place": pa.array(rank_idx + 1, pa.int32()),
                    "eco": eco_codes.take(eco_idx),
                    "score": scores[player_idx, eco_idx],
                    "because_of": eco_codes.take(contributor_idx),
                }
            )

    return _map_affinity_batches(
        repertoires,
        select_top_openings,
        "player string, place int, eco string, score double, because_of string",
    )


def recommend_openings(game_texts: DataFrame, top_n: int = 5) -> DataFrame:
    """Fit on all players and recommend openings for each.

    A player is omitted if none of their openings co-occurs with an opening they have not played.
    """
    repertoires = materialize(build_repertoires(game_texts))
    return recommend(fit(repertoires), repertoires, top_n)
