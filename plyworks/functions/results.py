"""Column expressions for game results, termination types and result aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard PGN result values. Any other value is treated as an unfinished game.
WHITE_WIN = "1-0"
BLACK_WIN = "0-1"
DRAW = "1/2-1/2"
FINISHED_RESULTS = [WHITE_WIN, BLACK_WIN, DRAW]
UNFINISHED = "*"

RESULT_COUNT_COLUMNS = {"white_wins": WHITE_WIN, "black_wins": BLACK_WIN, "draws": DRAW}
_RATE_COLUMNS = {
    "white_wins": "white_win_rate",
    "black_wins": "black_win_rate",
    "draws": "draw_rate",
}


def is_win(result: Column, as_white: Column) -> Column:
    return result == F.when(as_white, WHITE_WIN).otherwise(BLACK_WIN)


def outcome(result: Column, as_white: Column) -> Column:
    """Return ``win``, ``loss`` or ``draw`` for the given colour. Unfinished games count as draws."""
    return (
        F.when(is_win(result, as_white), "win")
        .when(is_win(result, ~as_white), "loss")
        .otherwise("draw")
    )


def score(result: Column, as_white: Column) -> Column:
    """Return the given colour's score: 1 for a win, 0 for a loss, and 0.5 for a draw or unfinished game."""
    return (
        F.when(is_win(result, as_white), 1.0)
        .when(is_win(result, ~as_white), 0.0)
        .otherwise(0.5)
    )


def expected_score(rating_diff: Column) -> Column:
    """Return the Elo expected score for a player rated ``rating_diff`` points above the opponent."""
    return 1 / (1 + F.pow(10.0, -rating_diff / 400))


def parse_termination(termination: Column) -> Column:
    """Classify a game's ending as ``timeout``, ``resign`` or ``other`` using only its termination tag."""
    reason = F.lower(termination)
    return (
        F.when(reason.contains("time"), "timeout")
        .when(reason == "normal", "resign")
        .otherwise("other")
    )


def termination_kind(parsed_termination: Column, last_san: Column) -> Column:
    """Return ``mate`` if the last move is checkmate, regardless of the tag; otherwise ``parsed_termination``."""
    return F.when(last_san.endswith("#"), "mate").otherwise(parsed_termination)


def count_results(total_col: str) -> list[Column]:
    """Build aggregates for the row count, aliased as ``total_col``, and the count of each finished ``result``."""
    counts = [
        F.expr(f"count_if(result = '{result}') AS {name}")
        for name, result in RESULT_COUNT_COLUMNS.items()
    ]
    return [F.expr(f"count(*) AS {total_col}"), *counts]


def sum_results(total_col: str) -> list[Column]:
    """Build aggregates that sum the counts produced by ``count_results``."""
    return [
        F.expr(f"sum({name}) AS {name}") for name in (total_col, *RESULT_COUNT_COLUMNS)
    ]


def result_rates(total_col: str) -> list[Column]:
    """Return each result count as a fraction of ``total_col``. Unfinished games count only in the denominator."""
    return [
        F.expr(f"{count_col} / {total_col} AS {rate_col}")
        for count_col, rate_col in _RATE_COLUMNS.items()
    ]
