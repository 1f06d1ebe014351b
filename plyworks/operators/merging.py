"""Merge corpora into a single deduplicated corpus with unique game ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.operators.games import collect_move_lists, get_consistent_games
from plyworks.operators.skew import lookup_join, salted_join
from plyworks.runtime.workspace import materialize
from plyworks.schemas import GAME_KEY

# Distinct games shorter than this often have identical moves, so they are duplicates only if their ids also match.
MIN_DEDUP_PLIES = 20


def build_merge_mapping(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Map each game in either table to its ``merged_game_id``, number of ``copies`` and ``is_kept`` flag.

    A game is valid if, after deduplication, it has one games row and exactly the plies 1 to ``ply_count``; invalid
    games get a null id. Among games with the same moves, the canonical one is chosen by most positions, then most
    evaluations, then lowest corpus id and game id. The merged id combines the canonical game's corpus id and game id.
    """
    source_keys = [
        df.select(*GAME_KEY, F.lit(df is plies).alias("has_plies"))
        for df in (games, plies)
    ]
    all_keys = (
        source_keys[0]
        .union(source_keys[1])
        .groupBy(*GAME_KEY)
        .agg(F.expr("any(has_plies) AS has_plies"))
    )
    flag_cols = F.expr("fen_before IS NOT NULL AS replayed"), F.expr(
        "eval_cp IS NOT NULL AS evaluated"
    )
    move_summaries = collect_move_lists(plies, "san", *flag_cols).selectExpr(
        *GAME_KEY,
        "if(moves.ply = sequence(1, size(moves)), size(moves), NULL) AS numbered",
        "sha2(to_json(moves.san), 256) AS line",
        "size(array_remove(moves.replayed, false)) AS replayed",
        "size(array_remove(moves.evaluated, false)) AS evaluated",
    )
    is_valid = "ply_count = if(has_plies, numbered, 0)"
    candidates = materialize(
        all_keys.join(get_consistent_games(games, "ply_count"), GAME_KEY, "left")
        .join(move_summaries, GAME_KEY, "left")
        .selectExpr(
            *GAME_KEY,
            f"if({is_valid}, concat(nvl(line, ''), ' ', if(ply_count < {MIN_DEDUP_PLIES}, game_id, '')), NULL) AS moves",
            "struct(-nvl(replayed, 0) AS replayed, -nvl(evaluated, 0) AS evaluated, corpus_id, game_id) AS claim",
        )
    )
    valid_games = candidates.filter("moves IS NOT NULL")
    canonical_games = valid_games.groupBy("moves").agg(
        F.expr("min(claim) AS best"), F.expr("count(*) AS copies")
    )
    return salted_join(
        candidates, canonical_games, ["moves"], GAME_KEY, "left"
    ).selectExpr(
        "corpus_id",
        "game_id",
        "concat(url_encode(best.corpus_id), '/', best.game_id) AS merged_game_id",
        "copies",
        "claim <=> best AS is_kept",
    )


def apply_merge_mapping(df: DataFrame, mapping: DataFrame, corpus_id: str) -> DataFrame:
    """Return the distinct games or plies rows of canonical games, rekeyed with ``corpus_id`` and their merged ids."""
    canonical_ids = mapping.filter("is_kept").select(*GAME_KEY, "merged_game_id")
    new_key_cols = {"corpus_id": F.lit(corpus_id), "game_id": F.col("merged_game_id")}
    return (
        lookup_join(df, canonical_ids, GAME_KEY)
        .withColumns(new_key_cols)
        .select(df.columns)
        .distinct()
    )
