"""Reconstruct games from stored rows that may contain duplicates or conflicts.

Identical rows are redeliveries and are deduplicated. Conflicting rows for a game or ply indicate an id collision;
the moves of those games cannot be separated, so the id is excluded. The remaining games are *consistent*.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyworks.functions.arrays import prevent_inlining, deduplicate_by_key
from plyworks.functions.fen import normalized_fen
from plyworks.functions.quality import centipawn_loss, think_time
from plyworks.operators.skew import SkewedKeys
from plyworks.runtime.session import repartition_if_small
from plyworks.schemas import GAME_KEY, GAMES, PLIES

# Predicates on the plies table, for ``collect_move_lists``.
IS_REPLAYED = "fen_before IS NOT NULL"
HAS_EVAL = "eval_cp IS NOT NULL"
HAS_CLOCK = "clock_ms IS NOT NULL"

# Common (field, offset) lags for ``explode_moves``.
EVAL_BEFORE = ("eval_cp", -1)
CLOCK_BEFORE = ("clock_ms", -2)


@cache
def position() -> Column:
    """Derive ``normalized_fen`` from ``fen_before``."""
    return normalized_fen(F.col("fen_before")).alias("normalized_fen")


@cache
def move_loss() -> Column:
    """Compute centipawn loss from ``side``, ``eval_before`` and ``eval_cp``."""
    return centipawn_loss(F.col("side"), F.col("eval_before"), F.col("eval_cp"))


@cache
def move_think_time() -> Column:
    """Compute think time from ``clock_before`` and ``clock_ms``."""
    return think_time(F.col("clock_before"), F.col("clock_ms"))


def row_fingerprint(schema: StructType) -> Column:
    """Hash the non-key columns into a 64-bit ``version``, to compare rows without shuffling unused columns."""
    hash_args = ", ".join(
        f"{name}, isnull({name})" for name in schema.names if name not in GAME_KEY
    )
    return F.expr(f"xxhash64({hash_args}) AS version")


def get_consistent_games(games: DataFrame, *columns: str) -> DataFrame:
    """Return one row with the key and the given columns for each game whose rows are all identical."""
    versions = games.select(
        *GAME_KEY, F.struct(row_fingerprint(GAMES), *columns).alias("game")
    )
    version_bounds = versions.groupBy(*GAME_KEY).agg(
        F.expr("min(game) AS game"), F.expr("max(game.version) AS other")
    )
    return (
        version_bounds.filter("game.version = other")
        .select(*GAME_KEY, "game.*")
        .drop("version")
    )


def collect_move_lists(
    plies: DataFrame, *fields: Column | str, where: Column | str = "true"
) -> DataFrame:
    """Return one row per consistent game with ``moves``, an ordered array of structs of ``ply`` and ``fields``.

    ``where`` selects the plies to collect. Excluded plies are still checked for conflicts, so the filter can't be
    applied to the input beforehand. Games with no matching plies are retained with an empty array.

    The result is partitioned by game, so downstream per-game operations need no further shuffle.
    Group size is bounded by the game length or the skew threshold: skewed ids are checked for conflicts before
    collection, and those without conflicts only have duplicates, which are deduplicated before the shuffle.
    """
    if skewed_keys := SkewedKeys.find(plies, GAME_KEY):
        bounded_plies = skewed_keys.join(
            plies, _find_conflicting_games(skewed_keys.inside(plies)), "left_anti"
        )
    else:
        bounded_plies = repartition_if_small(plies, GAME_KEY)
    move = F.when(
        F.expr(where) if isinstance(where, str) else where, F.struct("ply", *fields)
    ).alias("move")
    hashed_plies = bounded_plies.select(
        *GAME_KEY,
        "ply",
        prevent_inlining(F.struct(row_fingerprint(PLIES), move)).alias("row"),
    )
    move_lists = hashed_plies.groupBy(*GAME_KEY).agg(
        F.expr("sort_array(collect_set(row.move)) AS moves"),
        F.expr("size(collect_set(row.version)) = size(collect_set(ply)) AS sound"),
    )
    return move_lists.filter("sound").drop("sound")


def _find_conflicting_games(plies: DataFrame) -> DataFrame:
    versions = plies.select(*GAME_KEY, "ply", row_fingerprint(PLIES)).groupBy(
        *GAME_KEY, "ply"
    )
    return (
        versions.agg(F.expr("min(version) != max(version) AS differ"))
        .filter("differ")
        .select(*GAME_KEY)
        .distinct()
    )


def join_game_columns(
    move_lists: DataFrame, games: DataFrame, *columns: str
) -> DataFrame:
    """Inner join move lists to the consistent rows of ``games``, adding the given columns."""
    return move_lists.join(get_consistent_games(games, *columns), GAME_KEY)


def keep_first_visits(move_lists: DataFrame) -> DataFrame:
    """Deduplicate each game's replayed moves by ``normalized_fen``, keeping the first occurrence."""
    return move_lists.withColumn("moves", _first_visits_expr())


@cache
def _first_visits_expr() -> Column:
    return deduplicate_by_key(F.col("moves"), F.col("moves.normalized_fen"))


def explode_moves(
    move_lists: DataFrame, *parallel_arrays: str, **offset_fields: tuple[str, int]
) -> DataFrame:
    """Explode ``moves`` and any ``parallel_arrays`` into one row per move, preserving the other game columns.

    Each keyword argument adds a lag or lead column: ``eval_before=("eval_cp", -1)`` is ``eval_cp`` one ply
    earlier. Offsets refer to ply numbers, not array indices, so the value is null if that exact ply is missing.
    """
    arrays = {"move": "moves"} | {name: name for name in parallel_arrays}
    offset_exprs = []
    for name, (field, offset) in offset_fields.items():
        shifted_arrays = _shifted_list_exprs(offset)
        when_clauses = (
            f"WHEN {alias}.ply = move.ply + {offset}L THEN {alias}.{field}"
            for alias in shifted_arrays
        )
        arrays |= shifted_arrays
        offset_exprs.append(f"CASE {' '.join(when_clauses)} END AS {name}")
    exploded = move_lists.selectExpr(
        f"* EXCEPT ({', '.join(['moves', *parallel_arrays])})",
        f"inline(arrays_zip({', '.join(arrays.values())})) AS ({', '.join(arrays)})",
    )
    return exploded.selectExpr("*", "move.*", *offset_exprs).drop(
        *arrays.keys() - parallel_arrays
    )


def _shifted_list_exprs(offset: int) -> dict[str, str]:
    """Build SQL for each shift of ``moves`` up to ``offset``. If plies are missing, the target can be at any shift."""
    if offset > 0:
        return {
            f"ahead_{step}": f"slice(moves, {step + 1}, size(moves))"
            for step in range(1, offset + 1)
        }
    lag_template = "slice(array_repeat(NULL, {}) || moves, 1, size(moves))"
    return {
        f"behind_{step}": lag_template.format(step) for step in range(1, 1 - offset)
    }
