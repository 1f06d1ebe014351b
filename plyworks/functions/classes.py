"""Dimensions for grouping and filtering games: speed, rating band and calendar month."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.tags import UNKNOWN

# Each label maps to its exclusive upper bound.
SPEEDS = {
    "ultrabullet": 29,
    "bullet": 179,
    "blitz": 479,
    "rapid": 1499,
    "classical": None,
}
RATING_BANDS = {
    "<1200": 1200,
    "1200-1599": 1600,
    "1600-1999": 2000,
    "2000-2399": 2400,
    "2400+": None,
}

# Assumed number of moves per side when estimating game duration.
TYPICAL_MOVES = 40


def _classify(value: Column, upper_bounds: dict[str, int | None]) -> Column:
    label = F.when(value.isNull(), UNKNOWN)
    for name, upper_bound in upper_bounds.items():
        label = (
            label.otherwise(name)
            if upper_bound is None
            else label.when(value < upper_bound, name)
        )
    return label


def _extract_time_control_field(time_control: Column, pattern: str) -> Column:
    return (
        F.nullif(F.regexp_extract(time_control, pattern, 1), F.lit(""))
        .try_cast("int")
        .cast("long")
    )


def _increment_seconds(time_control: Column) -> Column:
    return _extract_time_control_field(time_control, r"\A[^+]*+\+(-?\d++)\+*+\z")


def estimated_seconds(time_control: Column) -> Column:
    """Estimate thinking time per side from a ``base`` or ``base+increment`` tag. Return null for other formats."""
    base = _extract_time_control_field(time_control, r"\A(-?\d++)(?![^+])")
    increment = F.when(
        time_control.rlike(r"\+[^+]"), _increment_seconds(time_control)
    ).otherwise(0)
    return base + TYPICAL_MOVES * increment


def increment_ms(time_control: Column) -> Column:
    """Return the per-move increment of a ``base+increment`` tag in milliseconds, or 0 for other formats."""
    return F.coalesce(_increment_seconds(time_control), F.lit(0)) * 1000


def classify_speed(seconds: Column) -> Column:
    return _classify(seconds, SPEEDS)


def game_elo(white_elo: Column, black_elo: Column) -> Column:
    """Return the players' mean rating, truncated to an integer. If one rating is null, return the other."""
    return F.coalesce(
        ((white_elo.cast("long") + black_elo) / 2).cast("int"), white_elo, black_elo
    )


def rating_band(elo: Column) -> Column:
    return _classify(elo, RATING_BANDS)


def is_calendar_month(year_month: Column) -> Column:
    return year_month.rlike(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z")


def month_index(year_month: Column) -> Column:
    """Convert ``YYYY-MM`` to an index in which consecutive months differ by one, even across year boundaries."""
    return F.substring(year_month, 1, 4).try_cast("int") * 12 + F.substring(
        year_month, 6, 2
    ).try_cast("int")
