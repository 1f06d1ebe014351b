"""Queries that validate, backfill, slice and export the stored corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.operators import duplicates, filters, validation
from plyworks.operators.rendering import render_pgn
from plyworks.operators.skew import lookup_join
from plyworks.plans import maintenance
from plyworks.runtime.folders import exists
from plyworks.runtime.workspace import materialize, new_scratch_dir
from plyworks.schemas import GAME_KEY, GAMES
from plyworks.sinks.corpus_store import (
    CORPUS_PARTITION_COLUMNS,
    SLICE_PARTITION_COLUMNS,
    CorpusStore,
)
from plyworks.sinks.pgn_export import write_pgn
from plyworks.sources.tables import TableReader

CLUB_BLITZ_FILTER = filters.CorpusFilter(rating_band="1600-1999", time_control="blitz")
MERGED_CORPUS = "merged"


def corpus_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored games with inconsistent, duplicate or incomplete rows."""
    tables = TableReader(spark, folder)
    return validation.integrity_audit(tables.games, tables.plies)


def annotation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute replay, evaluation and clock coverage for each corpus."""
    tables = TableReader(spark, folder)
    return validation.annotation_coverage(tables.games, tables.plies)


def duplicate_games(spark: SparkSession, folder: str) -> DataFrame:
    """Find games with identical moves stored under multiple IDs or in multiple corpora."""
    return duplicates.duplicate_games(TableReader(spark, folder).plies)


def similar_games(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of games that share most of their positions after the opening."""
    return duplicates.similar_games(TableReader(spark, folder).plies)


def sample_games(spark: SparkSession, folder: str, rate: float = 0.15) -> DataFrame:
    """Return a deterministic sample of the games."""
    sample = filters.sample_games(TableReader(spark, folder).games, rate)
    return sample.select("corpus_id", "game_id", "result", "ply_count", "bucket")


def replay_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay unreplayed games and merge their plies into the output store, reading from that store if it has games."""
    store = CorpusStore(spark, output or new_scratch_dir(spark, "replay"))
    plies = (
        store.plies.read()
        if exists(spark, store.games.folder)
        else TableReader(spark, folder).plies
    )
    return maintenance.backfill_replay(plies, store).select(
        "corpus_id", "game_id", "ply", "san", "uci", "fen_before"
    )


def eval_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill missing evaluations from other games that reached the same position, and return the valid games' plies."""
    plies = maintenance.backfill_evaluations(
        TableReader(spark, folder).plies,
        output or new_scratch_dir(spark, "evaluations"),
    )
    return plies.filter("is_sound").select(
        "corpus_id", "game_id", "ply", "eval_cp", "eval_source", "support"
    )


def merge_corpora(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge all corpora into one deduplicated corpus, and return each merged game with its lineage."""
    tables = TableReader(spark, folder)
    store = CorpusStore(spark, output or new_scratch_dir(spark, "merge"))
    sources = maintenance.merge_corpora(
        tables.games, tables.plies, store, MERGED_CORPUS
    ).filter("is_kept")
    lineage = sources.selectExpr(
        "merged_game_id",
        "corpus_id AS source_corpus_id",
        "game_id AS source_game_id",
        "copies",
    )
    merged_id = F.col("game_id").alias("merged_game_id")
    count_columns = {
        "ply_rows": "*",
        "replayed_rows": "fen_before",
        "eval_rows": "eval_cp",
    }
    plies_by_game = store.plies.read([MERGED_CORPUS]).groupBy(merged_id)
    return (
        lineage.join(
            store.games.read([MERGED_CORPUS]).select(merged_id, "result"),
            "merged_game_id",
        )
        .join(
            plies_by_game.agg(
                *(F.count(column).alias(name) for name, column in count_columns.items())
            ),
            "merged_game_id",
            "left",
        )
        .fillna(0, list(count_columns))
    )


def export_pgn(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export valid games as compressed PGN files per corpus, and return their PGN texts."""
    tables = TableReader(spark, folder)
    pgn_texts = materialize(render_pgn(tables.games, tables.plies))
    write_pgn(pgn_texts, f"{output or new_scratch_dir(spark, 'export')}/pgn")
    return pgn_texts


def _count_plies_per_game(store: CorpusStore) -> DataFrame:
    return store.plies.read().groupBy(*GAME_KEY).agg(F.expr("count(*) AS ply_rows"))


def upsert_games(
    spark: SparkSession, folder: str, output: str | None = None, ply_buckets: int = 8
) -> DataFrame:
    """Write the parsed tables, upsert the incoming PGN texts into them, and return the games with their ply counts."""
    tables = TableReader(spark, folder)
    store = maintenance.store_tables(
        tables,
        output or new_scratch_dir(spark, "upsert"),
        CORPUS_PARTITION_COLUMNS,
        ply_buckets,
    )
    maintenance.upsert_games(tables.pgn_texts, store)
    games_with_counts = lookup_join(
        store.games.read(), _count_plies_per_game(store), GAME_KEY, "left"
    )
    return games_with_counts.selectExpr(*GAMES.names, "nvl(ply_rows, 0) AS ply_rows")


def derive_corpus_slice(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    keep: filters.CorpusFilter = CLUB_BLITZ_FILTER,
) -> DataFrame:
    """Write the parsed tables, derive a filtered slice, and return the row counts and first month of each game in it."""
    output = output or new_scratch_dir(spark, "slice")
    source = maintenance.store_tables(
        TableReader(spark, folder), f"{output}/parsed", SLICE_PARTITION_COLUMNS
    )
    target = CorpusStore(spark, f"{output}/slice", SLICE_PARTITION_COLUMNS)
    maintenance.derive_slice(source, target, keep)
    game_stats = (
        target.games.read()
        .groupBy(*GAME_KEY)
        .agg(F.expr("count(*) AS game_rows"), F.expr("min(year_month) AS first_month"))
    )
    return game_stats.join(_count_plies_per_game(target), GAME_KEY, "left").selectExpr(
        "corpus_id",
        "game_id",
        "game_rows",
        "nvl(ply_rows, 0) AS ply_rows",
        "first_month",
    )
