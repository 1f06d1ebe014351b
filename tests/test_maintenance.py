"""Test upserts, backfills, merges, slices, incremental totals and exports."""

import gzip
from functools import partial

import pytest

from plyworks.functions.fen import START_POSITION
from plyworks.operators.filters import CorpusFilter
from plyworks.operators.metrics import position_stats
from plyworks.operators.parsing import parse_games
from plyworks.plans import maintenance
from plyworks.plans.maintenance import (
    backfill_evaluations,
    derive_slice,
    merge_corpora,
    upsert_games,
)
from plyworks.plans.position_totals import PositionTotals
from plyworks.queries import curation
from plyworks.runtime.session import configured, create_local_df
from plyworks.schemas import GAMES, PGN_TEXTS, PLIES
from plyworks.sinks.corpus_store import (
    CORPUS_PARTITION_COLUMNS,
    SLICE_PARTITION_COLUMNS,
    CorpusStore,
)
from plyworks.sinks.corpus_table import CorpusTable
from tests.compare import assert_same_rows, normalize_rows
from tests.costs import count_shuffled_rows, collect_task_metrics
from tests.odd_tables import (
    game_row,
    make_game_text,
    make_ply_row,
    make_text_rows,
    write_tables,
)
from tests.slow_files import split_at_event_tags

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

GAME_ROWS = [
    game_row("a", result="*", year_month="2023-01"),
    game_row("a", result="*", year_month="2023-01"),
    game_row("b"),
    game_row("b", corpus_id="web", result="0-1"),
]
PLY_ROWS = [
    make_ply_row("a", 1, fen_before="p"),
    make_ply_row("b", 1, fen_before="q"),
    make_ply_row("b", 1, corpus_id="web", fen_before="q"),
]


@pytest.fixture
def tables(spark):
    return create_local_df(spark, GAME_ROWS, GAMES), create_local_df(
        spark, PLY_ROWS, PLIES
    )


@pytest.fixture
def store(spark, tables, tmp_path) -> CorpusStore:
    store = CorpusStore(spark, str(tmp_path / "parsed"))
    store.write(*tables)
    return store


def stop(*_):
    raise InterruptedError


def test_concurrent_game_and_ply_writes_use_same_spark_conf(
    spark, tables, tmp_path, monkeypatch
):
    conf_snapshots = []
    # Run the writes sequentially so the games write can't pick up the plies write's config by chance.
    monkeypatch.setattr("plyworks.runtime.session.MAX_CONCURRENT_JOBS", 1)
    monkeypatch.setattr(
        CorpusTable, "overwrite", lambda *_: conf_snapshots.append(spark.conf.getAll)
    )
    CorpusStore(spark, str(tmp_path)).write(*tables)
    assert conf_snapshots[0] == conf_snapshots[1]


def test_retried_upsert_moves_game_to_new_partition(
    spark, store, tmp_path, monkeypatch
):
    texts = create_local_df(
        spark,
        make_text_rows(
            [make_game_text("1. d4 d5", Site="x/a", Result="0-1", Date="2023.02.01")]
        ),
        PGN_TEXTS,
    )
    other_files = [
        *tmp_path.glob("parsed/*/corpus_id=web/**/part-*"),
        *tmp_path.glob("parsed/games/*/*2024-06/*/part-*"),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.plies, "replace", stop)
        upsert_games(texts, store)
    upsert_games(texts, store)
    assert normalize_rows(
        store.games.read(["club"]).select("game_id", "year_month")
    ) == [("a", "2023-02"), ("b", "2024-06")]
    assert normalize_rows(store.plies.read(["club"]).select("game_id", "san")) == [
        ("a", "d4"),
        ("a", "d5"),
        ("b", "e4"),
    ]
    assert len(other_files) == 4 and all(file.exists() for file in other_files)


def test_derive_slice_is_idempotent_and_duplicates_do_not_fan_out(
    spark, store, tmp_path
):
    first, second = (
        CorpusStore(spark, str(tmp_path / name), SLICE_PARTITION_COLUMNS)
        for name in ("first", "second")
    )
    derive_slice(store, first, CorpusFilter(time_control="blitz"))
    derive_slice(first, second, CorpusFilter(time_control="blitz"))
    assert_same_rows(second.games.read(), store.games.read())
    assert_same_rows(second.plies.read(), store.plies.read())
    with pytest.raises(ValueError, match="whole"):
        second.games.read(["club"])


def test_totals_track_added_and_removed_corpora_after_failed_commit(
    spark, tables, tmp_path, monkeypatch
):
    totals = PositionTotals(spark, str(tmp_path))
    totals.add(*tables, ["web"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(totals, "_commit", stop)
        totals.add(*tables, ["club"])
    assert normalize_rows(totals.read()) == [("q", 1, 1, 0, 1, 0)]
    totals.add(*tables, ["club", "web"])
    assert normalize_rows(totals.read()) == [("p", 1, 2, 0, 0, 0), ("q", 2, 2, 1, 1, 0)]
    totals.withdraw(["club", "unknown"])
    totals.withdraw(["club"])
    assert (normalize_rows(totals.read()), totals.corpus_ids()) == (
        [("q", 1, 1, 0, 1, 0)],
        {"web"},
    )


def test_pgn_export_round_trips(spark, tmp_path):
    plies = [
        make_ply_row(game_id, ply, san=san)
        for game_id in "ab"
        for ply, san in enumerate(["e4", "e5", "Qh5"], 1)
    ]
    folder = write_tables(
        tmp_path,
        games=[game_row("a"), game_row("b", white_elo=None, result="*")],
        plies=plies,
    )
    result = curation.export_pgn(spark, folder, str(tmp_path / "out"))
    files = tmp_path.glob("out/pgn/corpus_id=club/*.pgn.gz")
    texts = [
        (text,)
        for file in files
        for text in split_at_event_tags(gzip.decompress(file.read_bytes()))
    ]
    assert_same_rows(result.select("pgn"), texts)
    parsed = parse_games(spark.createDataFrame(texts, "pgn string")).select(
        "game_id", "result", "white_elo", "sans"
    )
    assert_same_rows(
        parsed,
        [
            ("a", "1-0", 1710, ["e4", "e5", "Qh5"]),
            ("b", "*", None, ["e4", "e5", "Qh5"]),
        ],
    )


def test_upsert_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    game_ids = [f"g{i}" for i in range(30)]
    plies = create_local_df(
        spark, [make_ply_row(game_id, 1) for game_id in game_ids], PLIES
    )
    CorpusStore(spark, str(tmp_path), ply_buckets=4).write(
        create_local_df(spark, map(game_row, game_ids), GAMES), plies
    )
    store = CorpusStore(spark, str(tmp_path))
    target_bucket = store.with_bucket(plies).filter("game_id = 'g7'").first().bucket
    other_files = {
        file: file.read_bytes()
        for file in tmp_path.glob(f"plies/*/bucket=[!{target_bucket}]/part-*")
    }
    for file in other_files:
        # Temporarily corrupt the other buckets so the upsert fails if it reads them.
        file.write_bytes(b"unreadable")
    upsert_games(
        create_local_df(
            spark, make_text_rows([make_game_text("1. d4", Site="x/g7")]), PGN_TEXTS
        ),
        store,
    )
    for file, content in other_files.items():
        assert file.read_bytes() == b"unreadable"
        file.write_bytes(content)
    assert len(other_files) == 3
    assert normalize_rows(store.plies.read().groupBy("san").count()) == [
        ("d4", 1),
        ("e4", 29),
    ]


def make_long_game_store(spark, folder, game_id_expr: str) -> CorpusStore:
    """Create a store of 20,000 synthetic plies. ``game_id_expr`` is a SQL expression over the row's ``id``."""
    column_exprs = [
        "'club'",
        game_id_expr,
        "int(id % 200 + 1)",
        "'white'",
        "'e4'",
        "''",
        "'p'",
        "0",
        "0",
    ]
    store = CorpusStore(spark, str(folder), CORPUS_PARTITION_COLUMNS, ply_buckets=2)
    store.write(
        create_local_df(spark, [], GAMES),
        spark.range(20_000).selectExpr(*column_exprs).toDF(*PLIES.names),
    )
    return store


def make_pgn_texts_df(spark, *game_ids: str):
    return create_local_df(
        spark,
        make_text_rows(
            [make_game_text("1. d4", Site=f"x/{game_id}") for game_id in game_ids]
        ),
        PGN_TEXTS,
    )


@pytest.mark.parametrize("threshold, shuffles", [("10m", 0), ("-1", 1)])
def test_upsert_shuffles_unchanged_plies_at_most_once(
    spark, tmp_path, threshold, shuffles
):
    store = make_long_game_store(spark, tmp_path, "'g' || id DIV 200")
    texts = make_pgn_texts_df(spark, "new", *(f"g{i}" for i in range(10)))
    with configured(spark, {BROADCAST_SETTING: threshold}):
        assert (
            count_shuffled_rows(spark, partial(upsert_games, texts, store))
            < shuffles * 20_000 + 1000
        )
    assert normalize_rows(store.plies.read().groupBy("san").count()) == [
        ("d4", 11),
        ("e4", 18_000),
    ]
    assert len(list(tmp_path.glob("plies/*/*/part-*"))) <= 4


def test_upsert_does_not_shuffle_skewed_key_to_single_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "_ROWS_TOGETHER", 1000)
    store = make_long_game_store(
        spark, tmp_path, "if(id < 19000, 'crowded', 'g' || id DIV 200)"
    )
    with configured(spark, {BROADCAST_SETTING: "-1"}):
        tasks = collect_task_metrics(
            spark, partial(upsert_games, make_pgn_texts_df(spark, "crowded"), store)
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 11_000
    )
    assert normalize_rows(store.plies.read().groupBy("san").count()) == [
        ("d4", 1),
        ("e4", 1000),
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_upsert_replaces_orphan_plies_and_preserves_unmatched_duplicates_and_null_ids(
    spark, tmp_path, threshold
):
    unchanged_plies = [
        make_ply_row("b", 1),
        make_ply_row("b", 1),
        make_ply_row(None, 1),
        make_ply_row("", 1),
        make_ply_row("a", 1, corpus_id="web"),
    ]
    games = create_local_df(spark, map(game_row, ["a", "a", "b", "b", None]), GAMES)
    store = CorpusStore(spark, str(tmp_path), CORPUS_PARTITION_COLUMNS)
    store.write(
        games,
        create_local_df(
            spark,
            [
                *unchanged_plies,
                make_ply_row("a", 1),
                make_ply_row("a", 1),
                make_ply_row("stray", 7),
            ],
            PLIES,
        ),
    )
    texts = [
        None,
        "",
        *(make_game_text("1. d4", Site=f"x/{game_id}") for game_id in ("a", "stray")),
        make_game_text("*", Site="x/a"),
    ]
    with configured(spark, {BROADCAST_SETTING: threshold}):
        upsert_games(
            create_local_df(spark, make_text_rows(texts) * 2, PGN_TEXTS), store
        )
    assert_same_rows(
        store.games.read().select("game_id"),
        [("a",), ("b",), ("b",), (None,), ("stray",)],
    )
    assert_same_rows(
        store.plies.read().filter("san = 'e4'"),
        create_local_df(spark, unchanged_plies, PLIES),
    )
    assert normalize_rows(
        store.plies.read().filter("san = 'd4'").select("game_id", "ply")
    ) == [("stray", 1)]


def test_upsert_compacts_small_files(spark, tmp_path):
    plies = create_local_df(
        spark, [make_ply_row(f"g{i}", 1) for i in range(30)], PLIES
    ).repartition(6)
    store = CorpusStore(spark, str(tmp_path), CORPUS_PARTITION_COLUMNS)
    store.write(create_local_df(spark, [], GAMES), plies)
    assert len(list(tmp_path.glob("plies/*/part-*"))) > 4
    upsert_games(make_pgn_texts_df(spark, "g1", "new"), store)
    assert (
        len(list(tmp_path.glob("plies/*/part-*"))) == 1
        and store.plies.read().count() == 31
    )


def test_replay_backfill_adds_positions_and_preserves_other_games(
    spark, empty, tmp_path
):
    store = CorpusStore(spark, str(tmp_path))
    plies = [*PLY_ROWS, make_ply_row("gap", 2), make_ply_row("new", 1)]
    store.write(
        create_local_df(spark, [game_row("new")], GAMES),
        create_local_df(spark, plies, PLIES),
    )
    assert curation.replay_backfill(spark, empty, str(tmp_path)).count() == 1
    assert_same_rows(
        store.plies.read().filter("game_id != 'new'"),
        create_local_df(spark, plies[:-1], PLIES),
    )
    assert normalize_rows(position_stats(store.games.read(), store.plies.read())) == [
        ("club", START_POSITION, 1, 1, 0, 0)
    ]


def test_backfill_imputes_missing_evaluations_without_dropping_rows(spark, tmp_path):
    evaluations = {"a": 50, "b": -20, "c": 99_999, "d": 10, "e": None}
    plies = [
        make_ply_row(game_id, 1, eval_cp=eval_cp)
        for game_id, eval_cp in evaluations.items()
    ]
    plies += [
        make_ply_row(game_id, 2, fen_before=f"p w - - {i} 1")
        for i, game_id in enumerate(evaluations)
    ]
    plies += [
        make_ply_row("?", 1),
        make_ply_row("?", 1, san="d4"),
        make_ply_row("?", 2, fen_before="p w - -"),
    ]
    result = backfill_evaluations(create_local_df(spark, plies, PLIES), str(tmp_path))
    assert normalize_rows(
        result.filter("eval_source = 'borrowed'").select(
            "game_id", "eval_cp", "support"
        )
    ) == [("e", 10, 4)]
    assert result.count() == len(plies)


def test_merge_reports_lineage_for_every_game_and_preserves_sources(spark, store):
    games = [game_row("a", corpus_id=corpus_id, ply_count=1) for corpus_id in "xy"] + [
        game_row("short", ply_count=2)
    ]
    plies = [
        make_ply_row("a", 1, corpus_id="x"),
        make_ply_row("a", 1, corpus_id="y", eval_cp=5),
        make_ply_row("stray", 1),
    ]
    lineage = merge_corpora(
        create_local_df(spark, games, GAMES),
        create_local_df(spark, plies * 2, PLIES),
        store,
        "all",
    )
    expected = [
        ("x", "a", "y/a"),
        ("y", "a", "y/a"),
        ("club", "short", None),
        ("club", "stray", None),
    ]
    assert_same_rows(lineage.select("corpus_id", "game_id", "merged_game_id"), expected)
    assert normalize_rows(store.inventory()) == [
        ("all", 1, 1, 1, 1),
        ("club", 3, 2, 0, 2),
        ("web", 1, 1, 0, 1),
    ]
