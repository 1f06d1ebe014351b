"""Ridge regression model that estimates a game's average Elo rating from move quality."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.fen import BOOK_PLIES
from plyworks.functions.quality import BLUNDER_CP
from plyworks.functions.results import DRAW, parse_termination
from plyworks.models.training import (
    SPEED_FLAGS,
    feature_vector,
    linear_score,
    with_train_test_split,
)
from plyworks.operators.games import (
    EVAL_BEFORE,
    HAS_EVAL,
    explode_moves,
    collect_move_lists,
    move_loss,
)
from plyworks.runtime.workspace import materialize
from plyworks.schemas import GAME_KEY

MIN_EVALUATED_PLIES = 20

# Fallback estimate when there are no rated training games.
DEFAULT_ELO = 1500.0

# A position is considered decided when either side's advantage exceeds this threshold.
_DECIDED_CP = 2000

# Quality features are averaged over post-book moves in undecided positions. Short games give noisy estimates,
# so each average is smoothed towards a prior mean using a pseudo-count of moves.
_PRIOR_MOVE_COUNT = 10
_QUALITY_FEATURES = {
    "log_loss": (f"log1p(least(loss, {BLUNDER_CP}))", 2.5),
    "small_loss": ("least(loss, 100)", 35),
    "best_share": ("int(loss <= 5)", 0.35),
    "inaccuracy_share": ("int(loss >= 50)", 0.3),
    "mistake_share": ("int(loss >= 100)", 0.15),
    "blunder_share": (f"int(loss >= {BLUNDER_CP})", 0.05),
}
_FEATURE_EXPRS = [
    *_QUALITY_FEATURES,
    "book_loss",
    "ln(evaluated)",
    f"result = '{DRAW}'",
    "ending = 'timeout'",
    *SPEED_FLAGS,
]


def build_game_features(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Return move-quality features and ``actual_elo`` (null if unrated) for each game with enough evaluated plies."""
    game_columns = ["white_elo", "black_elo", "result", "termination", "time_control"]
    move_lists = with_train_test_split(
        collect_move_lists(plies, "side", "eval_cp", where=HAS_EVAL),
        games,
        *game_columns,
    ).withColumns(
        {
            "evaluated": F.size("moves"),
            "actual_elo": F.expr("(double(white_elo) + black_elo) / 2"),
            "ending": parse_termination(F.col("termination")),
        }
    )
    moves = explode_moves(
        move_lists.filter(f"evaluated >= {MIN_EVALUATED_PLIES}"),
        eval_before=EVAL_BEFORE,
    )
    eligible_filter = f"FILTER (WHERE ply > {BOOK_PLIES} AND eval_before BETWEEN -{_DECIDED_CP} AND {_DECIDED_CP})"
    quality_exprs = (
        f"(nvl(sum({feature_expr}) {eligible_filter}, 0) + {_PRIOR_MOVE_COUNT * prior_mean}D)"
        f" / (count(loss) {eligible_filter} + {_PRIOR_MOVE_COUNT}) AS {name}"
        for name, (feature_expr, prior_mean) in _QUALITY_FEATURES.items()
    )
    book_loss_expr = f"avg(log1p(least(loss, {BLUNDER_CP}))) FILTER (WHERE ply <= {BOOK_PLIES} AND loss IS NOT NULL) AS book_loss"
    return (
        moves.withColumn("loss", move_loss())
        .groupBy(
            *GAME_KEY,
            "training",
            "actual_elo",
            "evaluated",
            "result",
            "ending",
            "time_control",
        )
        .agg(*map(F.expr, [*quality_exprs, book_loss_expr]))
    )


def fit(game_features: DataFrame) -> LinearRegressionModel:
    examples = game_features.select("actual_elo", feature_vector(_FEATURE_EXPRS))
    return LinearRegression(labelCol="actual_elo", solver="normal", regParam=5.0).fit(
        examples
    )


def predict(model: LinearRegressionModel, game_features: DataFrame) -> DataFrame:
    """Add an ``estimated_elo`` column with the predicted rating."""
    return game_features.withColumn(
        "estimated_elo",
        linear_score(_FEATURE_EXPRS, model.coefficients, model.intercept),
    )


def held_out_predictions(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Fit on the rated training games and estimate ratings for the holdout and unrated games."""
    game_features = materialize(build_game_features(games, plies))
    is_training_example = F.expr("training AND actual_elo IS NOT NULL")
    train_df = game_features.filter(is_training_example)
    holdout_df = game_features.filter(~is_training_example)
    predictions = (
        holdout_df.withColumn("estimated_elo", F.lit(DEFAULT_ELO))
        if train_df.isEmpty()
        else predict(fit(train_df), holdout_df)
    )
    return predictions.select("corpus_id", "game_id", "actual_elo", "estimated_elo")
