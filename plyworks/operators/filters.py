"""Corpus filters on rating band, time control and date range, plus deterministic sampling."""

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.sampling import id_bucket


@cache
def game_bucket() -> Column:
    """Map ``game_id`` to a deterministic value in [0, 1). Samples and holdout sets are ranges of this value."""
    return id_bucket(F.col("game_id"))


# Predicate builder for each filter setting. A null ``game_date`` fails both date bounds.
_FILTER_PREDICATES: dict[str, Callable[[Column], Column]] = {
    "rating_band": lambda band: F.col("rating_band") == band,
    "time_control": lambda time_control: F.col("time_control") == time_control,
    "date_from": lambda start_date: F.col("game_date") >= start_date,
    "date_to": lambda end_date: F.col("game_date") <= end_date,
    "sample_rate": lambda rate: game_bucket() < rate,
}


@dataclass(frozen=True)
class CorpusFilter:
    """Filter settings for a corpus. ``None``, ``''`` and sample rates not strictly between 0 and 1 are ignored.

    Dates are inclusive and formatted as ``YYYY-MM-DD``.
    """

    rating_band: str | None = None
    time_control: str | None = None
    date_from: str | None = None
    date_to: str | None = None
    sample_rate: float | None = None

    def limits(self) -> dict[str, str | float]:
        """Return the active filter settings."""
        settings = {name: value for name, value in asdict(self).items() if value}
        return {
            name: value
            for name, value in settings.items()
            if name != "sample_rate" or 0 < value < 1
        }

    def condition(self) -> Column:
        """Build a predicate on the games table, using literals to allow partition pruning and predicate pushdown."""
        return reduce(
            and_,
            (
                _FILTER_PREDICATES[name](F.lit(value))
                for name, value in self.limits().items()
            ),
            F.lit(True),
        )


def matches_filters(filters: Column, names: Iterable[str]) -> Column:
    """Build a predicate from the named fields of ``filters``, a per-row struct of settings. Null fields are ignored."""
    return reduce(
        and_,
        (
            filters[name].isNull() | _FILTER_PREDICATES[name](filters[name])
            for name in names
        ),
        F.lit(True),
    )


def filter_funnel(
    texts: DataFrame, broken_files: DataFrame, corpora: DataFrame
) -> DataFrame:
    """Count the games that fail each filter and those that pass all filters, for every corpus in ``corpora``.

    Used to diagnose unexpectedly small corpora, so it also counts ``tagless_texts`` and ``broken_files``, which
    yield no games. ``texts`` must be parsed with ``keep_untagged=True``. A game can fail multiple filters.
    """
    fields_sql = ", ".join(
        f"nullif({name}, '') AS {name}"
        for name in _FILTER_PREDICATES
        if name != "sample_rate"
    )
    rate_sql = (
        "if(sample_rate > 0 AND sample_rate < 1, sample_rate, NULL) AS sample_rate"
    )
    settings = corpora.selectExpr(
        "corpus_id", f"struct({fields_sql}, {rate_sql}) AS limits"
    )
    filters = F.col("limits")
    is_game = F.size("tags") > 0
    conditions = {
        "game_count": is_game,
        **{
            f"fail_{name}": is_game & ~matches_filters(filters, [name]).eqNullSafe(True)
            for name in _FILTER_PREDICATES
        },
        "kept": is_game & matches_filters(filters, _FILTER_PREDICATES),
        "tagless_texts": ~is_game,
    }
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    text_counts = (
        texts.join(settings, "corpus_id").groupBy("corpus_id").agg(*count_exprs)
    )
    broken_counts = broken_files.groupBy("corpus_id").agg(
        F.expr("count(*) AS broken_files")
    )
    return (
        corpora.select("corpus_id")
        .join(text_counts, "corpus_id", "left")
        .join(broken_counts, "corpus_id", "left")
        .fillna(0)
    )


def sample_games(games: DataFrame, rate: float) -> DataFrame:
    """Sample the games whose ``bucket`` is below ``rate``.

    Sampling is deterministic per id across corpora and runs, and a lower rate yields a subset of a higher one.
    """
    return games.filter(CorpusFilter(sample_rate=rate).condition()).withColumn(
        "bucket", game_bucket()
    )
