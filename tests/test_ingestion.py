"""Test the ingestion job's output, overwrite semantics and cleanup."""

from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.pandas.types import to_arrow_schema

from plyworks.operators.filters import CorpusFilter
from plyworks.plans.ingestion import IngestRequest, ingest, ingest_texts
from plyworks.queries import ingestion, parsing, streams
from plyworks.queries.statements import prepend_ctes
from plyworks.runtime.folders import exists
from plyworks.runtime.session import create_local_df
from plyworks.schemas import GAMES, PGN_TEXTS, PLIES
from plyworks.sinks.corpus_store import CorpusStore
from plyworks.sources import pgn_files
from plyworks.sources.raw_folder import CorpusSource
from tests import slow_chess, slow_files
from tests.compare import assert_same_rows, read_table, normalize_rows, run_sql
from tests.odd_tables import make_game_text, make_text_rows, write_tables

BLITZ = make_game_text(
    Site="x/quick", TimeControl="180+2", Date="2024.12.05", WhiteElo="1100"
)
RAPID = make_game_text(
    "1. d4 d5 2. c4",
    Site="x/slow",
    TimeControl="900",
    Date="2024.11.30",
    WhiteElo="2450",
)


@pytest.fixture(params=["odd", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(tmp_path) -> Path:
    dump_path = tmp_path / "raw/dumps/2024-12/games.pgn.zst"
    dump_path.parent.mkdir(parents=True)
    dump_path.write_bytes(zstandard.compress(f"{BLITZ}\n\n{RAPID}\n".encode()))
    (tmp_path / "raw/club [é] 100%.pgn").write_text(RAPID)
    return tmp_path / "raw"


def columns(rows, column_names):
    return [tuple(row[name] for name in column_names) for row in rows]


def make_ply_rows(games, replay=False):
    rows = []
    for game in games:
        sans = [ply["san"] for ply in game["plies"]]
        steps = slow_chess.replay(sans) if replay else [("", None)] * len(sans)
        rows += [
            game | ply | {"uci": uci, "fen_before": fen}
            for ply, (uci, fen) in zip(game["plies"], steps)
        ]
    return rows


def test_ingest_monthly_dumps_returns_filtered_games(spark, folder):
    expected = columns(slow_files.kept(folder, ["monthly"]), GAMES.names)
    assert_same_rows(ingestion.ingest_monthly_dumps(spark, folder), expected)


def test_ingest_uploads_returns_plies(spark, folder):
    expected = columns(make_ply_rows(slow_files.kept(folder, ["upload"])), PLIES.names)
    assert_same_rows(ingestion.ingest_uploads(spark, folder), expected)


def test_ingest_date_range_applies_date_bounds(spark, folder):
    result = ingestion.ingest_date_range(spark, folder)
    assert_same_rows(
        result,
        columns(
            slow_files.kept(folder, ["monthly", "upload"], use_dates=True),
            result.columns,
        ),
    )


def test_filter_funnel_counts_rejections_per_filter(spark, folder):
    counts = {
        corpus_id: [[0] * 7]
        for corpus_id in read_table(folder, "corpora")["corpus_id"].to_pylist()
    }
    for game, corpus in slow_files.join_games_with_corpora(folder):
        failures = slow_files.get_filter_failures(game, corpus).values()
        counts[game["corpus_id"]].append([1, *failures, not any(failures)])
    expected = [
        (corpus_id, *map(sum, zip(*rows))) for corpus_id, rows in counts.items()
    ]
    assert_same_rows(
        parsing.filter_funnel(spark, folder).drop("tagless_texts", "broken_files"),
        expected,
    )


def test_filter_funnel_reports_why_corpora_are_empty(spark, tmp_path):
    # Synthetic inputs: a deliberately corrupted file and a non-PGN text file.
    files = [
        dict(
            file_id=1, corpus_id="broken", object_key="a.zst", payload=b"not compressed"
        ),
        dict(file_id=2, corpus_id="prose", object_key="b", payload=b"no games here"),
    ]
    corpora = [dict(corpus_id=corpus_id) for corpus_id in ("broken", "prose", "void")]
    funnel = parsing.filter_funnel(
        spark, write_tables(tmp_path, pgn_files=files, corpora=corpora)
    )
    result = funnel.select("corpus_id", "game_count", "tagless_texts", "broken_files")
    assert normalize_rows(result) == [
        ("broken", 0, 0, 1),
        ("prose", 0, 1, 0),
        ("void", 0, 0, 0),
    ]


def test_replay_populates_positions(spark, odd):
    expected = make_ply_rows(
        slow_files.kept(odd, ["monthly", "upload"], replayed_only=True), replay=True
    )
    assert_same_rows(
        ingestion.ingest_with_replay(spark, odd), columns(expected, PLIES.names)
    )


def test_dump_to_metrics_writes_all_five_metrics_idempotently(spark, odd, tmp_path):
    games = slow_files.kept(odd, ["monthly"], replayed_only=True)
    metrics_sql = """
        SELECT corpus_id, 'openings', eco, opening_name, game_count, white_win_rate FROM opening_stats
        UNION SELECT corpus_id, 'endgames', material_signature, '', frequency, stronger_side_win_rate FROM endgame_stats
        UNION SELECT corpus_id, 'positions', normalized_fen, '', reach_count, white_win_rate FROM position_stats
        UNION SELECT corpus_id, 'tricky', normalized_fen, '', support, blunder_probability FROM tricky_positions
        UNION SELECT corpus_id, 'summary', '', '', total_games, draw_rate FROM corpus_summary WHERE total_games > 0
    """
    expected = run_sql(
        odd,
        prepend_ctes(metrics_sql),
        games=pa.Table.from_pylist(games, to_arrow_schema(GAMES)),
        plies=pa.Table.from_pylist(
            make_ply_rows(games, replay=True), to_arrow_schema(PLIES)
        ),
    )
    for _ in range(2):
        assert_same_rows(ingestion.dump_to_metrics(spark, odd, str(tmp_path)), expected)
    assert spark.read.parquet(str(tmp_path / "runs")).count() == 2 * len(
        {game["corpus_id"] for game in games}
    )


def test_streaming_ingest_counts_each_file_once(spark, odd):
    file_stats = {}
    for game in slow_files.parsed(odd):
        game_count, ply_count, eval_count, month = file_stats.get(
            key := (game["file_id"], game["corpus_id"]), (0, 0, 0, "")
        )
        eval_count += sum(ply["eval_cp"] is not None for ply in game["plies"])
        file_stats[key] = (
            game_count + 1,
            ply_count + game["ply_count"],
            eval_count,
            max(month, game["year_month"]),
        )
    assert_same_rows(
        streams.stream_ingest_files(spark, odd),
        [key + stats for key, stats in file_stats.items()],
    )


def test_corpora_can_share_dump_with_different_filter_and_replay_options(
    spark, raw, tmp_path
):
    store = CorpusStore(spark, str(tmp_path / "parsed"))
    december_source = CorpusSource("monthly", month="2024-12")
    requests = [
        IngestRequest("all", december_source),
        IngestRequest(
            "blitz", december_source, CorpusFilter(time_control="blitz"), replay=True
        ),
        IngestRequest(
            "mixed",
            CorpusSource(
                "upload", ("club [é] 100%.pgn", "dumps", "dumps/2024-12/games.pgn.zst")
            ),
        ),
    ]
    assert ingest(requests, str(raw), store) == 0
    assert normalize_rows(store.inventory()) == [
        ("all", 2, 2, 5, 5),
        ("blitz", 1, 1, 2, 2),
        ("mixed", 3, 2, 8, 8),
    ]
    replayed_plies = store.plies.read().where("uci != ''")
    assert normalize_rows(replayed_plies.select("corpus_id", "uci")) == [
        ("blitz", "e2e4"),
        ("blitz", "e7e5"),
    ]
    assert (
        tmp_path / "parsed/games/corpus_id=all/year_month=2024-11/rating_band=2400+"
    ).is_dir()


def test_failed_run_preserves_raw_files_and_removes_staging_dir(
    spark, raw, tmp_path, monkeypatch
):
    store = CorpusStore(spark, str(tmp_path / "parsed"))
    staging_dirs = []
    stage_blocks = pgn_files.stage_blocks
    paths_before = sorted(raw.rglob("*"))

    def spy_stage_blocks(files, staging_dir):
        staging_dirs.append(staging_dir)
        return stage_blocks(files, staging_dir)

    def interrupt_write(*_):
        assert exists(spark, staging_dirs[0])
        raise InterruptedError

    monkeypatch.setattr(pgn_files, "stage_blocks", spy_stage_blocks)
    monkeypatch.setattr(CorpusStore, "write_plies", interrupt_write)
    with pytest.raises(InterruptedError):
        ingest(
            [IngestRequest("all", CorpusSource("monthly", month="2024-12"))],
            str(raw),
            store,
        )
    assert not exists(spark, staging_dirs[0])
    assert sorted(raw.rglob("*")) == paths_before


def test_rerun_overwrites_previous_output_and_preserves_other_corpora(spark, tmp_path):
    store = CorpusStore(spark, str(tmp_path))
    rerun_rows = make_text_rows([BLITZ, RAPID], "a/b") + make_text_rows([RAPID], "")
    ingest_texts(
        create_local_df(
            spark, rerun_rows + make_text_rows([RAPID], "other"), PGN_TEXTS
        ),
        store,
    )
    ingest_texts(
        create_local_df(spark, rerun_rows, PGN_TEXTS),
        store,
        CorpusFilter(time_control="blitz"),
    )
    assert normalize_rows(store.inventory()) == [
        ("a/b", 1, 1, 2, 2),
        ("other", 1, 1, 3, 3),
    ]
    assert store.plies.read([""]).isEmpty()
    assert [
        path.parent.name for path in tmp_path.glob("games/*/year_month=2024-11")
    ] == ["corpus_id=other"]


def test_invalid_requests_are_rejected_before_writing(spark, raw, tmp_path):
    store = CorpusStore(spark, str(tmp_path / "parsed"))
    with pytest.raises(ValueError, match="source type"):
        CorpusSource("ftp", ("games.pgn",))
    with pytest.raises(ValueError, match="keys"):
        CorpusSource("upload", month="2024-12")
    with pytest.raises(ValueError, match="corpus"):
        IngestRequest(None, CorpusSource("monthly", month="2024-12"))
    with pytest.raises(ValueError, match="once"):
        ingest(
            [IngestRequest("all", CorpusSource("monthly", month="2024-12"))] * 2,
            str(raw),
            store,
        )
    with pytest.raises(FileNotFoundError, match="1999-01"):
        ingest(
            [IngestRequest("all", CorpusSource("monthly", month="1999-01"))],
            str(raw),
            store,
        )
    assert not (tmp_path / "parsed").exists()


@pytest.mark.parametrize("keys, games", [(("club",), 3), (("club/_club.pgn",), 1)])
def test_ingests_files_with_underscore_or_dot_prefix(spark, tmp_path, keys, games):
    (tmp_path / "club/.old").mkdir(parents=True)
    for name in (
        "_club.pgn",
        "ok.pgn",
        ".old/.games.pgn",
        ".ok.pgn.crc",
        "late.pgn._COPYING_",
    ):
        (tmp_path / "club" / name).write_text(BLITZ)
    store = CorpusStore(spark, str(tmp_path / "parsed"))
    ingest([IngestRequest("club", CorpusSource("upload", keys))], str(tmp_path), store)
    assert store.games.read().count() == games


def test_month_too_long_for_partition_path_round_trips(spark, tmp_path):
    store = CorpusStore(spark, str(tmp_path))
    texts = [BLITZ, make_game_text(Date=f"2024.{'7' * 300}.01")]
    ingest_texts(create_local_df(spark, make_text_rows(texts), PGN_TEXTS), store)
    assert normalize_rows(store.games.read(["club"]).select("year_month")) == [
        ("2024-12",),
        ("2024-" + "7" * 300,),
    ]


@pytest.mark.parametrize("failing", ["games", "plies"])
def test_failed_write_leaves_both_tables_unchanged(spark, tmp_path, failing):
    store = CorpusStore(spark, str(tmp_path))
    ingest_texts(
        create_local_df(
            spark,
            make_text_rows([BLITZ], "a") + make_text_rows([RAPID], "b"),
            PGN_TEXTS,
        ),
        store,
    )
    paths_before = sorted(tmp_path.rglob("*"))
    tables = {"games": store.games.read(), "plies": store.plies.read()}
    tables[failing] = tables[failing].where(
        "corpus_id = 'a' OR raise_error('unreadable ' || game_id)"
    )
    with pytest.raises(Exception, match="unreadable"):
        store.write(**tables, corpus_ids=["a", "b"])
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert normalize_rows(store.inventory()) == [
        ("a", 1, 1, 2, 2),
        ("b", 1, 1, 3, 3),
    ] and not store.is_unfinished("a")
