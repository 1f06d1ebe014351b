"""Move quality and think time metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A move that loses at least this many centipawns is a blunder.
BLUNDER_CP = 300

# Evaluations are clamped to this magnitude wherever mate scores would skew an average.
EVAL_LIMIT_CP = 1000


def _clamp_non_negative(value: Column) -> Column:
    return F.when(value < 0, 0).otherwise(value)


def eval_for_side(side: Column, eval_cp: Column) -> Column:
    """Return the evaluation from the given side's perspective: positive when that side is better."""
    return F.when(side == "white", 1).otherwise(-1) * eval_cp.cast("long")


def clamp_eval(eval_cp: Column, limit: int = EVAL_LIMIT_CP) -> Column:
    return (
        F.when(eval_cp > limit, limit).when(eval_cp < -limit, -limit).otherwise(eval_cp)
    )


def centipawn_loss(side: Column, eval_before: Column, eval_after: Column) -> Column:
    """Return the moving player's centipawn loss, floored at 0, or null if either evaluation is null."""
    return _clamp_non_negative(
        eval_for_side(side, eval_before.cast("long") - eval_after)
    )


def is_blunder(loss: Column, threshold_cp: int = BLUNDER_CP) -> Column:
    return loss >= threshold_cp


def think_time(
    clock_before: Column, clock_after: Column, increment_ms: Column | int = 0
) -> Column:
    """Return the milliseconds spent on a move, floored at 0, or null if either clock is null."""
    return _clamp_non_negative(clock_before.cast("long") - clock_after + increment_ms)
