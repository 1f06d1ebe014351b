"""Predict opening moves by rating band, using move frequencies with back-off to more general contexts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.classes import rating_band
from plyworks.functions.fen import BOOK_PLIES
from plyworks.models.training import with_train_test_split
from plyworks.operators.games import (
    IS_REPLAYED,
    explode_moves,
    collect_move_lists,
    position,
)
from plyworks.operators.skew import salted_join
from plyworks.runtime.workspace import materialize

# Back-off contexts, from most to least specific: position and rating band, position only, the player's
# previous move, ply number, and a global fallback.
_BACKOFF_CONTEXTS_EXPR = (
    "stack(5, 0, normalized_fen, level, 1, normalized_fen, '', 2, side || ' ' || own_last_san, '',"
    " 3, string(ply), '', 4, '', '') AS (generality, context, context_level)"
)
_CONTEXT_KEY = ["context", "context_level", "generality"]

# Prior weight, in games, for smoothing a rating band's counts towards the position's overall move distribution.
_PRIOR_GAME_COUNT = 50


def build_book_move_features(
    games: DataFrame, plies: DataFrame, book_plies: int = BOOK_PLIES
) -> DataFrame:
    """Return one row per replayed book move, with the player's rating band (``level``) and previous move."""
    move_lists = collect_move_lists(
        plies, "side", "san", position(), where=f"{IS_REPLAYED} AND ply <= {book_plies}"
    )
    moves = explode_moves(
        with_train_test_split(move_lists, games, "white_elo", "black_elo"),
        own_last_san=("san", -2),
    )
    mover_band = rating_band(F.expr("if(side = 'white', white_elo, black_elo)"))
    return moves.withColumn("level", mover_band).drop("white_elo", "black_elo")


def fit(move_features: DataFrame) -> DataFrame:
    """Build a lookup table with the ``predicted_san`` for every context in the training data."""
    counts = (
        move_features.selectExpr("san", _BACKOFF_CONTEXTS_EXPR)
        .filter("context IS NOT NULL")
        .groupBy(*_CONTEXT_KEY, "san")
        .count()
    )
    window_sum_template = "sum(count) OVER (PARTITION BY context, generality{})"
    smoothed_counts = counts.selectExpr(
        "*", f"{window_sum_template.format('')} AS everybody"
    ).selectExpr(
        "*",
        f"count + {_PRIOR_GAME_COUNT} * {window_sum_template.format(', san')} / everybody AS weight",
    )
    return smoothed_counts.groupBy(*_CONTEXT_KEY).agg(
        F.expr("min(struct(-weight, san)).san AS predicted_san")
    )


def predict(model: DataFrame, move_features: DataFrame) -> DataFrame:
    """Return each move's actual ``san`` and the ``predicted_san`` from its most specific matching context."""
    move_key = ["game_id", "corpus_id", "ply", "san"]
    candidates = salted_join(
        move_features.selectExpr(*move_key, _BACKOFF_CONTEXTS_EXPR),
        model,
        _CONTEXT_KEY,
        move_key,
        "left",
    )
    best_prediction = F.expr(
        "min_by(predicted_san, generality) FILTER (WHERE predicted_san IS NOT NULL) AS predicted_san"
    )
    return (
        candidates.groupBy(*move_key)
        .agg(best_prediction)
        .selectExpr("corpus_id", "* EXCEPT (corpus_id)")
    )


def held_out_predictions(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Fit on the training games and predict every book move in the holdout games."""
    move_features = materialize(build_book_move_features(games, plies))
    return predict(
        fit(move_features.filter("training")), move_features.filter("NOT training")
    )
