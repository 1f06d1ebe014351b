"""Data quality checks for incoming texts and stored corpora."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import tags
from plyworks.functions.arrays import prevent_inlining
from plyworks.functions.board import count_playable_plies
from plyworks.functions.movetext import side_to_move
from plyworks.functions.results import FINISHED_RESULTS, UNFINISHED
from plyworks.operators.games import row_fingerprint
from plyworks.operators.parsing import parse_games
from plyworks.operators.skew import SkewedKeys
from plyworks.schemas import GAME_KEY, GAMES, PLIES

# Failure condition of each check, expressed over the per-game aggregates that ``integrity_audit`` computes.
_INTEGRITY_CHECKS = {
    "repeated_game": "game_rows > game_versions",
    "conflicting_game": "game_versions > 1",
    "repeated_ply": "ply_rows > ply_versions",
    "conflicting_ply": "ply_versions > plies",
    "orphan_plies": "game_rows IS NULL",
    "ply_count_mismatch": "least_declared != nvl(plies, 0) OR most_declared != nvl(plies, 0)",
    "ply_gap": "first_ply != 1 OR last_ply != plies",
    "wrong_side": "wrong_sides > 0",
    "replay_stopped": "replayed_rows BETWEEN 1 AND ply_rows - 1",
}


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def validate_texts(texts: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing each text's failed checks; an empty list means the text is valid.

    ``at_ply`` is the first ply that cannot be replayed from the standard start position, if any.
    """
    parsed = parse_games(texts, keep_untagged=True).withColumn(
        "playable", count_playable_plies("sans")
    )
    failure_conditions = {
        "no_id": F.coalesce(tags.extract_game_id(F.col("tags")), F.lit("")).isin(
            tags.PLACEHOLDERS
        ),
        "no_moves": F.expr("ply_count = 0"),
        "unknown_month": F.col("year_month") == tags.UNKNOWN,
        "unknown_result": ~F.col("result").isin(*FINISHED_RESULTS, UNFINISHED),
        "unplayable_move": F.expr("playable < ply_count"),
    }
    has_tags = F.expr("size(tags) > 0")
    return parsed.select(
        *texts.columns,
        F.when(has_tags, _matching_condition_names(failure_conditions))
        .otherwise(F.lit(["no_tags"]))
        .alias("reasons"),
        F.when(
            has_tags & failure_conditions["unplayable_move"], F.expr("playable + 1")
        ).alias("at_ply"),
    )


def explode_reasons(validated: DataFrame) -> DataFrame:
    """Return one row per invalid text and ``reason``, with ``at_ply`` set only for ``unplayable_move``."""
    failures = validated.withColumn("reason", F.explode("reasons")).drop("reasons")
    return failures.withColumn(
        "at_ply", F.expr("if(reason = 'unplayable_move', at_ply, NULL)")
    )


def _count_plies(plies: DataFrame, distinct: str) -> DataFrame:
    return (
        plies.withColumn("version", prevent_inlining(row_fingerprint(PLIES)))
        .groupBy(*GAME_KEY)
        .agg(
            F.expr("count(*) AS ply_rows"),
            F.expr(f"{distinct.format('version')} AS ply_versions"),
            F.expr(f"{distinct.format('ply')} AS plies"),
            F.expr("min(ply) AS first_ply"),
            F.expr("max(ply) AS last_ply"),
            F.count_if(F.col("side") != side_to_move(F.col("ply"))).alias(
                "wrong_sides"
            ),
            F.expr("count(fen_before) AS replayed_rows"),
        )
    )


def integrity_audit(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Check stored games for duplicate, conflicting or missing rows.

    Returns one row per game and ``problem``. Valid games produce no rows.
    """
    game_counts = (
        games.withColumn("version", row_fingerprint(GAMES))
        .groupBy(*GAME_KEY)
        .agg(
            F.expr("count(*) AS game_rows"),
            F.expr("count(DISTINCT version) AS game_versions"),
            F.expr("min(ply_count) AS least_declared"),
            F.expr("max(ply_count) AS most_declared"),
        )
    )
    ply_counts = SkewedKeys.find(plies, GAME_KEY).either_way(
        plies,
        ordinary=partial(_count_plies, distinct="size(collect_set({}))"),
        crowded=partial(_count_plies, distinct="count(DISTINCT {})"),
    )
    failed_checks = _matching_condition_names(
        {name: F.expr(condition) for name, condition in _INTEGRITY_CHECKS.items()}
    )
    return game_counts.join(ply_counts, GAME_KEY, "full").select(
        "corpus_id", "game_id", F.explode(failed_checks).alias("problem")
    )


def annotation_coverage(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Report each corpus's replay, evaluation and clock coverage, and flag which metrics have enough data."""
    per_game = plies.groupBy(*GAME_KEY).agg(
        F.expr("count(*) AS rows"),
        F.expr("count(fen_before) AS replayed"),
        F.expr("count(eval_cp) AS evaluated"),
        F.expr("count(clock_ms) AS clocked"),
        F.expr("count(fen_before, eval_cp) AS annotated"),
    )
    coverage = per_game.groupBy("corpus_id").agg(
        F.expr("sum(rows) AS ply_rows"),
        F.expr("sum(replayed) / sum(rows) AS replayed_share"),
        F.expr("sum(evaluated) / sum(rows) AS eval_share"),
        F.expr("sum(clocked) / sum(rows) AS clock_share"),
        F.expr("count_if(evaluated > 0) AS evaluated_games"),
        F.expr("max(replayed) > 0 AS positions_ready"),
        F.expr("max(annotated) >= 2 AS tricky_ready"),
    )
    game_counts = games.groupBy("corpus_id").agg(F.expr("count(*) AS game_rows"))
    count_columns = ["game_rows", "ply_rows", "evaluated_games"]
    return (
        game_counts.join(coverage, "corpus_id", "full")
        .fillna(0, count_columns)
        .fillna(False)
    )
