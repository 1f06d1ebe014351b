"""Shared helpers for the supervised models: train/test splitting and feature vector assembly."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.classes import SPEEDS
from plyworks.operators.filters import game_bucket
from plyworks.operators.games import get_consistent_games
from plyworks.schemas import GAME_KEY

TRAIN_FRACTION = 0.8

SPEED_FLAGS = [f"time_control = '{speed}'" for speed in SPEEDS]


def with_train_test_split(
    move_lists: DataFrame, games: DataFrame, *columns: str
) -> DataFrame:
    """Join move lists to the given columns of consistent games and add a ``training`` flag.

    The split assigns whole games by a hash of the id, so no game leaks between the training and holdout sets.
    """
    return move_lists.join(
        get_consistent_games(games, *columns).withColumn(
            "training", game_bucket() < TRAIN_FRACTION
        ),
        GAME_KEY,
    )


def _null_to_zero(term: str) -> str:
    """Cast a SQL expression to double and replace null with 0, so rows with missing inputs are kept."""
    return f"nvl(double({term}), 0D)"


def feature_vector(feature_exprs: Iterable[str]) -> Column:
    """Assemble SQL expressions into a ``features`` vector column."""
    return array_to_vector(
        F.expr(f"array({', '.join(map(_null_to_zero, feature_exprs))})")
    ).alias("features")


def linear_score(
    feature_exprs: Iterable[str], weights: Iterable[float], intercept: float
) -> Column:
    """Express a fitted linear model in SQL, so scoring stays in whole-stage codegen and allocates no vectors."""
    products = (
        f"{float(weight)!r}D * {_null_to_zero(term)}"
        for term, weight in zip(feature_exprs, weights, strict=True)
    )
    return F.expr(" + ".join([f"{float(intercept)!r}D", *products]))


def add_prior_examples(
    examples: DataFrame, num_classes: int, num_features: int
) -> DataFrame:
    """Append one example with all-zero features per class to a DataFrame of ``label`` and ``features``.

    This gives every class a non-zero probability and lets a model be fitted even on very little data.
    """
    prior_labels = examples.sparkSession.range(0, num_classes, numPartitions=1)
    return examples.union(
        prior_labels.select("id", feature_vector(["0"] * num_features))
    )
