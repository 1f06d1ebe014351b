"""Logistic regression model that predicts blunder probability from features known before the move is played."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.fen import piece_count, piece_placement
from plyworks.functions.quality import is_blunder, eval_for_side
from plyworks.models.training import (
    SPEED_FLAGS,
    feature_vector,
    linear_score,
    add_prior_examples,
    with_train_test_split,
)
from plyworks.operators.accuracy import explode_moves_with_loss
from plyworks.operators.games import CLOCK_BEFORE, HAS_EVAL, collect_move_lists
from plyworks.runtime.workspace import materialize

_FEATURE_EXPRS = [
    # Evaluation features. A forced mate is easy to miss, and a side that is being mated has nothing to lose.
    "tanh(view_cp / 400)",
    "tanh(abs(view_cp) / 200)",
    "tanh(abs(view_cp) / 1500)",
    "view_cp > 50000",
    "view_cp < -50000",
    "tanh(last_swing_cp / 300)",
    # Game phase features.
    "tanh(ply / 20)",
    "tanh(ply / 100)",
    "(pieces - 20) / 10",
    "pow((pieces - 20) / 10, 2)",
    "pieces IS NULL",
    # Player rating and clock features.
    "tanh((mover_elo - 1600D) / 800)",
    "exp(-abs(clock_before / 20000))",
    *SPEED_FLAGS,
]


def build_move_features(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Return pre-move features and the ``is_blunder`` label for each move with a known centipawn loss."""
    pieces = piece_count(piece_placement(F.col("fen_before"))).alias("pieces")
    move_lists = collect_move_lists(
        plies, "side", "eval_cp", "clock_ms", pieces, where=HAS_EVAL
    )
    move_lists = with_train_test_split(
        move_lists, games, "white_elo", "black_elo", "time_control"
    )
    return explode_moves_with_loss(
        move_lists, clock_before=CLOCK_BEFORE, eval_earlier=("eval_cp", -2)
    ).select(
        *[
            "corpus_id",
            "game_id",
            "ply",
            "training",
            "time_control",
            "pieces",
            "clock_before",
        ],
        eval_for_side(F.col("side"), F.col("eval_before")).alias("view_cp"),
        F.expr("abs(bigint(eval_before) - eval_earlier) AS last_swing_cp"),
        F.expr("if(side = 'white', white_elo, black_elo) AS mover_elo"),
        is_blunder(F.col("loss")).alias("is_blunder"),
    )


def fit(move_features: DataFrame) -> LogisticRegressionModel:
    examples = move_features.select(
        F.expr("bigint(is_blunder) AS label"), feature_vector(_FEATURE_EXPRS)
    )
    return LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(
        add_prior_examples(examples, 2, len(_FEATURE_EXPRS))
    )


def predict(model: LogisticRegressionModel, move_features: DataFrame) -> DataFrame:
    """Add a ``risk`` column with the predicted blunder probability."""
    return move_features.withColumn(
        "risk",
        1
        / (
            1
            + F.exp(-linear_score(_FEATURE_EXPRS, model.coefficients, model.intercept))
        ),
    )


def predict_holdout(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Fit on the training games and score every holdout move with a known centipawn loss."""
    move_features = materialize(build_move_features(games, plies))
    predictions = predict(
        fit(move_features.filter("training")), move_features.filter("NOT training")
    )
    return predictions.select("corpus_id", "game_id", "ply", "is_blunder", "risk")
