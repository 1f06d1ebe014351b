"""Multinomial logistic regression model that predicts result probabilities for a game in progress."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.results import BLACK_WIN, DRAW, WHITE_WIN
from plyworks.models.training import (
    feature_vector,
    linear_score,
    add_prior_examples,
    with_train_test_split,
)
from plyworks.operators.games import HAS_EVAL, explode_moves, collect_move_lists
from plyworks.runtime.workspace import materialize

_CLASSES = {"p_white": WHITE_WIN, "p_draw": DRAW, "p_black": BLACK_WIN}

# Probability floor for every result, because even a winning position can be lost on time.
_MIN_PROBABILITY = 1e-4

_LEAD_EXPR = "tanh(eval_cp / 400)"
_PROGRESS_EXPR = "tanh(ply / 80)"
_FEATURE_EXPRS = [
    _LEAD_EXPR,
    "tanh(eval_cp / 1500)",
    f"abs({_LEAD_EXPR})",
    _PROGRESS_EXPR,
    f"{_LEAD_EXPR} * ({_PROGRESS_EXPR} - 0.5)",
    f"abs({_LEAD_EXPR}) * ({_PROGRESS_EXPR} - 0.5)",
    f"{_LEAD_EXPR} * int(time_control IN ('ultrabullet', 'bullet'))",
    "tanh((double(white_elo) - black_elo) / 400)",
    "ln((abs(double(white_clock)) + 5000) / (abs(double(black_clock)) + 5000))",
]


def build_ply_features(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Return point-in-time features and the final ``result`` for each evaluated ply of a finished game."""
    move_lists = collect_move_lists(
        plies, "side", "eval_cp", "clock_ms", where=HAS_EVAL
    )
    move_lists = with_train_test_split(
        move_lists, games, "result", "white_elo", "black_elo", "time_control"
    )
    moves = explode_moves(
        move_lists.filter(F.col("result").isin(*_CLASSES.values())),
        other_clock=("clock_ms", -1),
    )
    return moves.selectExpr(
        "* EXCEPT (side, clock_ms, other_clock)",
        "if(side = 'white', clock_ms, other_clock) AS white_clock",
        "if(side = 'white', other_clock, clock_ms) AS black_clock",
    )


def fit(ply_features: DataFrame) -> LogisticRegressionModel:
    label = (
        F.array_position(F.lit(list(_CLASSES.values())), F.col("result")) - 1
    ).alias("label")
    examples = add_prior_examples(
        ply_features.select(label, feature_vector(_FEATURE_EXPRS)),
        len(_CLASSES),
        len(_FEATURE_EXPRS),
    )
    return LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=25, tol=1e-4
    ).fit(examples)


def predict(model: LogisticRegressionModel, ply_features: DataFrame) -> DataFrame:
    """Add the predicted probabilities as ``p_white``, ``p_draw`` and ``p_black``."""
    class_params = zip(
        _CLASSES, model.coefficientMatrix.toArray(), model.interceptVector
    )
    exp_logits = ply_features.withColumns(
        {
            name: F.exp(linear_score(_FEATURE_EXPRS, weights, bias))
            for name, weights, bias in class_params
        }
    )
    scale_expr = f"{1 - len(_CLASSES) * _MIN_PROBABILITY}D / ({' + '.join(_CLASSES)})"
    return exp_logits.withColumns(
        {
            name: F.expr(f"{_MIN_PROBABILITY}D + {name} * {scale_expr}")
            for name in _CLASSES
        }
    )


def held_out_predictions(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Fit on the training games and score every evaluated ply in the holdout games."""
    ply_features = materialize(build_ply_features(games, plies))
    predictions = predict(
        fit(ply_features.filter("training")), ply_features.filter("NOT training")
    )
    return predictions.select("corpus_id", "game_id", "ply", "result", *_CLASSES)
