"""Parse ``[%eval ...]`` and ``[%clk ...]`` annotations from move comments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.text import round_to_int

# Mate in N moves is stored as MATE_SCORE - N centipawns, negative when Black mates.
MATE_SCORE = 100_000

_MATE_EVAL_PATTERN = r"\[%eval\s+#(-?\d+)\]"
_PAWN_EVAL_PATTERN = r"\[%eval\s+(-?\d+(?:\.\d+)?)\]"
_CLOCK_PATTERN = r"\[%clk\s+([0-9:.]+)\]"


def _extract_annotation(comment: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(comment, pattern, 1), F.lit(""))


def eval_cp(comment: Column) -> Column:
    """Extract the engine evaluation in centipawns from White's perspective. Mate annotations take precedence."""
    mate = _extract_annotation(comment, _MATE_EVAL_PATTERN)
    moves_to_mate = F.ltrim(mate, F.lit("-")).try_cast("int")
    mate_score = F.when(mate.startswith("-"), -1).otherwise(1) * (
        MATE_SCORE - moves_to_mate
    )
    centipawns = round_to_int(
        _extract_annotation(comment, _PAWN_EVAL_PATTERN).try_cast("double") * 100
    )
    return F.when(
        comment.contains("#") & comment.rlike(_MATE_EVAL_PATTERN), mate_score
    ).when(comment.contains("[%eval"), centipawns)


def clock_ms(comment: Column) -> Column:
    """Extract the moving player's remaining time in milliseconds."""
    return parse_clock_ms(F.regexp_extract(comment, _CLOCK_PATTERN, 1))


def parse_clock_ms(clock: Column) -> Column:
    """Parse ``S``, ``M:S`` or ``H:M:S`` into milliseconds. Parts may have decimals; trailing colons are ignored."""
    parts = F.split(F.concat(F.lit("0:0:"), F.rtrim(clock, F.lit(":"))), ":")
    hours, minutes, seconds = (F.element_at(parts, index) for index in (-3, -2, -1))
    total_seconds = (
        hours.try_cast("double") * 3600
        + minutes.try_cast("double") * 60
        + seconds.try_cast("double")
    )
    return F.when(
        (F.size(parts) <= 5) & (seconds != ""), round_to_int(total_seconds * 1000)
    )
