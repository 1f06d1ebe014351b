"""Maintenance jobs for stored corpora: imports, upserts, backfills, merges, slices and validation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.operators import evaluations
from plyworks.operators.filters import CorpusFilter
from plyworks.operators.merging import build_merge_mapping, apply_merge_mapping
from plyworks.operators.parsing import explode_plies, get_latest_versions, parse_games
from plyworks.operators.replay import backfill_positions
from plyworks.operators.skew import lookup_join
from plyworks.operators.validation import validate_texts
from plyworks.runtime.folders import literal
from plyworks.runtime.session import (
    get_broadcast_threshold,
    estimate_input_bytes,
    run_concurrently,
    repartition_if_small,
    choose_partition_count,
    writing_unsorted,
)
from plyworks.runtime.sizing import estimate_task_count
from plyworks.runtime.workspace import materialize, persisted
from plyworks.schemas import DATED_GAMES, GAME_KEY
from plyworks.sinks.corpus_store import CorpusStore
from plyworks.sinks.corpus_table import (
    CorpusTable,
    collect_corpus_ids,
    folder_value,
    repartition_for_write,
    overwrite_parquet,
)
from plyworks.sources.tables import TableReader

# Number of adjacent rows of a stored file that a shuffle sends to the same task: roughly one input split.
_ROWS_TOGETHER = 500_000

# New rows add a file to their partition. Partitions that average more small files than this are compacted.
_FILES_PER_FOLDER = 4


def store_tables(
    tables: TableReader,
    folder: str,
    partition_columns: Sequence[str],
    ply_buckets: int = 0,
) -> CorpusStore:
    """Load already parsed games and plies into a store."""
    store = CorpusStore(tables.spark, folder, partition_columns, ply_buckets)
    store.write(tables.games, repartition_if_small(tables.plies, ["corpus_id"]))
    return store


def upsert_games(texts: DataFrame, store: CorpusStore) -> None:
    """Upsert PGN texts into a store: a game's latest version replaces all its stored rows, or is inserted.

    Only partitions that gain or lose a row are rewritten, and no other plies partitions are read. Each table is
    committed in one step and the result doesn't depend on these games' previous rows, so an interrupted run is
    safe to retry.
    """
    non_key_columns = [name for name in DATED_GAMES.names if name not in GAME_KEY]
    latest_games = materialize(
        get_latest_versions(parse_games(texts), *non_key_columns, "line", "sans")
    )

    def merge_games() -> None:
        """Upsert the games table. An update can change a game's month or band, so its old partition is rewritten too."""
        old_games = store.games.read(collect_corpus_ids(latest_games)).join(
            latest_games, GAME_KEY, "left_semi"
        )
        _replace_games(
            store,
            store.games,
            old_games.unionByName(latest_games.select(old_games.columns)),
            latest_games,
        )

    merge_plies = partial(
        _replace_games, store, store.plies, latest_games, explode_plies(latest_games)
    )
    with writing_unsorted(store.spark):
        run_concurrently(store.spark, [merge_games, merge_plies])


def backfill_replay(plies: DataFrame, store: CorpusStore) -> DataFrame:
    """Replay games that haven't been replayed, then upsert and return their plies. Other games are unchanged."""
    replayed_plies = materialize(backfill_positions(plies))
    with writing_unsorted(store.spark):
        _replace_games(
            store, store.plies, replayed_plies.filter("ply = 1"), replayed_plies
        )
    return replayed_plies


def _list_partitions(
    rows: DataFrame, partition_columns: Sequence[str]
) -> list[Sequence[str]]:
    """Collect the rows' distinct partition values to the driver, where Spark's own file listing holds them too."""
    return rows.select(*map(folder_value, partition_columns)).distinct().collect()


def _replace_games(
    store: CorpusStore, table: CorpusTable, games: DataFrame, new_rows: DataFrame
) -> None:
    """Rewrite the given games' partitions, replacing those games' existing rows with ``new_rows``.

    Retained rows are already partitioned, so only the new rows are repartitioned, unless small files have accumulated.
    """
    partitions = _list_partitions(store.with_bucket(games), table.partition_columns)
    existing_df = table.read_partitions(partitions)
    num_files = len(existing_df.inputFiles())
    retained_df = store.with_bucket(
        _exclude_games(existing_df, games) if num_files else existing_df
    )
    incoming_df = store.with_bucket(new_rows.select(table.schema.names))
    if num_files > _FILES_PER_FOLDER * max(
        len(partitions), estimate_task_count(existing_df)
    ):
        merged_df = repartition_for_write(
            incoming_df.unionByName(retained_df), table.partition_columns
        )
    else:
        merged_df = repartition_for_write(
            incoming_df, table.partition_columns
        ).unionByName(retained_df)
    table.replace(merged_df, partitions)


def _exclude_games(existing_df: DataFrame, games: DataFrame) -> DataFrame:
    """Filter out the given games' rows, keeping adjacent rows of a file in the same task.

    A key-only semi join first drops games that aren't stored yet. If the remaining keys are small enough to
    broadcast, no stored row is shuffled. Otherwise rows are repartitioned once by their position in their file and
    the keys are co-partitioned with them, so a skewed id such as ``?`` is never concentrated in one task.
    """
    num_tasks = max(
        choose_partition_count(existing_df), estimate_task_count(existing_df)
    )
    join_key = [*GAME_KEY, "task"]
    task_expr = f"int(pmod(hash(_metadata.file_path) + _metadata.row_index DIV {_ROWS_TOGETHER}, {num_tasks})) AS task"
    rows = existing_df.selectExpr("*", task_expr)
    replaced_keys = materialize(
        rows.select(join_key).distinct().join(games, GAME_KEY, "left_semi")
    )
    if estimate_input_bytes(replaced_keys) > get_broadcast_threshold(
        existing_df.sparkSession
    ):
        rows = rows.repartitionById(num_tasks, "task")
        replaced_keys = replaced_keys.repartitionById(num_tasks, "task")
    # Use a left join and filter: Spark would push an anti join below the repartition, adding a shuffle.
    flagged_df = rows.join(
        replaced_keys.withColumn("is_replaced", F.lit(True)), join_key, "left"
    )
    return flagged_df.filter("is_replaced IS NULL").select(existing_df.columns)


def backfill_evaluations(plies: DataFrame, folder: str) -> DataFrame:
    """Write ``position_values``, impute missing evaluations from them, then write and return ``evaluated_plies``."""
    moves = materialize(evaluations.with_next_position(plies))
    position_values = _write_and_reload(
        evaluations.compute_position_values(moves), f"{folder}/position_values"
    )
    return _write_and_reload(
        evaluations.impute_evaluations(plies, moves, position_values),
        f"{folder}/evaluated_plies",
    )


def merge_corpora(
    games: DataFrame, plies: DataFrame, target: CorpusStore, corpus_id: str
) -> DataFrame:
    """Store the deduplicated valid games as one corpus. Return the per-game merge mapping, as saved in ``sources``."""
    mapping = build_merge_mapping(games, plies)
    sources_table = CorpusTable(
        target.spark, f"{target.folder}/sources", mapping.schema, ["merged_corpus_id"]
    )
    mapping = _write_and_reload(mapping, sources_table.partition_folder(corpus_id))
    target.write(
        apply_merge_mapping(games, mapping, corpus_id),
        apply_merge_mapping(plies, mapping, corpus_id),
        [corpus_id],
    )
    return mapping


def derive_slice(
    source: CorpusStore,
    target: CorpusStore,
    corpus_filter: CorpusFilter,
    corpus_ids: Sequence[str] | None = None,
) -> None:
    """Copy the games that match a filter, with their plies, to another store. Other bands' partitions are pruned."""
    games = materialize(source.games.read(corpus_ids).filter(corpus_filter.condition()))
    plies = lookup_join(
        source.plies.read(corpus_ids),
        games.select(*GAME_KEY).distinct(),
        GAME_KEY,
        "left_semi",
    )
    target.write(games, plies, corpus_ids)


def quarantine_invalid_texts(
    texts: DataFrame, accepted_folder: str, quarantine_folder: str
) -> DataFrame:
    """Split unmodified texts into accepted and quarantined, overwriting both folders. Return the latter with reasons."""
    with persisted(validate_texts(texts)) as validated_df:
        write_accepted = partial(
            _write_and_reload,
            validated_df.filter("size(reasons) = 0").select(texts.columns),
            accepted_folder,
        )
        write_quarantined = partial(
            _write_and_reload,
            validated_df.filter("size(reasons) > 0"),
            quarantine_folder,
        )
        return run_concurrently(
            texts.sparkSession, [write_accepted, write_quarantined]
        )[1]


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    overwrite_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(folder))
