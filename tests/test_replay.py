"""Test board replay against hand-written positions, a reference implementation and stored game positions."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from plyworks.functions import board
from plyworks.functions.board import count_playable_plies, replay_moves
from plyworks.operators.replay import backfill_positions
from plyworks.queries import curation, parsing
from plyworks.queries.statements import load_statement, prepend_ctes
from plyworks.schemas import PLIES
from plyworks.sources.tables import TableReader
from tests import slow_chess
from tests.compare import assert_same_rows, read_table, run_sql
from tests.odd_tables import make_ply_row, write_tables


def replay_lines(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "sans array<string>")
    rows = df.select(replay_moves("sans"), count_playable_plies("sans")).collect()
    assert [count for _, count in rows] == [
        sum(step.uci != "" for step in steps) for steps, _ in rows
    ]
    return [[tuple(step) for step in steps] for steps, _ in rows]


def test_replay_returns_uci_and_fen_for_special_moves(spark):
    expected_last_steps = {
        "e4 e5": ("e7e5", "rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR b KQkq - 0 1"),
        "e4 a6 e5 d5 exd6": (
            "e5d6",
            "rnbqkbnr/1pp1pppp/p7/3pP3/8/8/PPPP1PPP/RNBQKBNR w KQkq d6 0 3",
        ),
        "e4 e5 Nf3 Nc6 Bc4 Bc5 O-O+": (
            "e1g1",
            "r1bqk1nr/pppp1ppp/2n5/2b1p3/2B1P3/5N2/PPPP1PPP/RNBQK2R w KQkq - 4 4",
        ),
        "a4 b5 axb5 h6 b6 h5 bxa7 h4 axb8=N": (
            "a7b8n",
            "rnbqkbnr/P1ppppp1/8/8/7p/8/1PPPPPPP/RNBQKBNR w KQkq - 0 5",
        ),
        "d4 e6 Nc3 Bb4 e3 a6 Ne2": (
            "g1e2",
            "rnbqk1nr/1ppp1ppp/p3p3/8/1b1P4/2N1P3/PPP2PPP/R1BQKBNR w KQkq - 0 4",
        ),
        "Ng1f3": ("g1f3", "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"),
    }
    assert [
        steps[-1]
        for steps in replay_lines(spark, [line.split() for line in expected_last_steps])
    ] == list(expected_last_steps.values())


def test_replay_stops_at_first_unplayable_move(spark):
    # Synthetic move sequences with deliberately malformed or illegal moves.
    playable_counts = {
        "e4 zz Nf3": 1,
        "e4 d5 ed5": 2,
        "Nxf3": 0,
        "nf3": 0,
        "e4 e5 O-O": 2,
        "e3 a6 Nc3 a5 Ne2": 4,
        "e4 a6 e5 d5 a3 a5 exd6": 6,
        "a4 b5 axb5 h6 b6 h5 bxa7 h4 axb8": 8,
        "f3 e5 g4 Qh4# a3": 4,
        "": 0,
    }
    replayed_lines = replay_lines(spark, [line.split() for line in playable_counts])
    assert [
        sum(fen is not None for _, fen in steps) for steps in replayed_lines
    ] == list(playable_counts.values())
    assert [len(steps) for steps in replayed_lines] == [
        len(line.split()) for line in playable_counts
    ]


def test_replay_matches_reference_implementation_on_random_games(spark):
    rng, lines, san_pool = random.Random(3), [], ["O-O", "O-O-O"]
    for _ in range(30):
        position, line = slow_chess.START_POSITION, []
        while len(line) < 110 and (moves := position.moves):
            weights = [
                40 if "O" in min(sans) else 4 if max(sans).islower() else 1
                for _, sans, _ in moves
            ]
            _, sans, position = rng.choices(moves, weights)[0]
            line.append(max(sorted(sans), key=len))
            san_pool += sorted(sans)
        prefix_lengths = [rng.randrange(min(len(line), 40)) for _ in range(6)]
        lines += [
            line,
            *(
                [*line[:length], rng.choice(san_pool), "a3"]
                for length in prefix_lengths
            ),
        ]
    assert replay_lines(spark, lines) == [slow_chess.replay(line) for line in lines]


def test_backfill_restores_missing_positions(spark, large_sample):
    query = """SELECT * EXCLUDE (normalized_fen) FROM sound_plies WINDOW game AS (PARTITION BY corpus_id, game_id)
               QUALIFY count(fen_before) OVER game > 0 AND count(*) OVER game = max(ply) OVER game"""
    original = run_sql(large_sample, prepend_ctes(query)).select(PLIES.names)
    stripped_df = spark.createDataFrame(original).withColumns(
        {"uci": F.lit(""), "fen_before": F.lit(None).cast("string")}
    )
    sort_keys = [(name, "ascending") for name in PLIES.names[:3]]
    restored = backfill_positions(stripped_df).toArrow().cast(original.schema)
    assert restored.sort_by(sort_keys).equals(original.sort_by(sort_keys))


def test_long_games_are_replayed_in_bounded_batches(spark, monkeypatch):
    original_play = board._play

    def play_with_size_limit(lines):
        if len(lines) > 1 and len(lines.flatten()) > 2**16:
            raise MemoryError(f"{len(lines.flatten())} plies in one pass")
        return original_play(lines)

    monkeypatch.setattr(board, "_play", play_with_size_limit)
    lines = ["Nf3 Nf6 Ng1 Ng8".split() * 50, [], None, ["d4"], ["e4"] * 70_000]
    line_ids_df = spark.range(4001, numPartitions=1).selectExpr(
        "int(if(id = 2000, 4, id % 4)) AS line"
    )
    games_df = line_ids_df.join(
        F.broadcast(
            spark.createDataFrame(enumerate(lines), "line int, sans array<string>")
        ),
        "line",
    )
    replay_counts = (
        games_df.groupBy("line", replay_moves("sans")).count().orderBy("line").collect()
    )
    assert [count for _, _, count in replay_counts] == [1000] * 4 + [1]
    assert [list(map(tuple, steps)) for _, steps, _ in replay_counts] == [
        slow_chess.replay(line or []) for line in lines
    ]


def test_backfill_processes_only_complete_games_without_positions(spark, tmp_path):
    def make_game_plies(game_id, line="e4 e5 Nf3"):
        return [
            make_ply_row(game_id, ply, san=san)
            for ply, san in enumerate(line.split(), 1)
        ]

    eligible_plies = (
        make_game_plies("plain")
        + make_game_plies("twice")
        + make_game_plies("garbled", "e4 Ke4 Nf3")
    )
    skipped_plies = (
        make_game_plies("gap")[::2]
        + make_game_plies("late start")[1:]
        + make_game_plies("shared")
        + make_game_plies("shared", "d4")
    )
    skipped_plies += make_game_plies("begun") + [
        make_ply_row("begun", 4, fen_before="8/8 w - - 0 1")
    ]
    result_df = curation.replay_backfill(
        spark,
        write_tables(
            tmp_path, plies=eligible_plies + make_game_plies("twice") + skipped_plies
        ),
    )
    expected_steps = [
        step
        for start in range(0, 9, 3)
        for step in slow_chess.replay(
            [row["san"] for row in eligible_plies[start : start + 3]]
        )
    ]
    assert_same_rows(
        result_df,
        [
            ("club", row["game_id"], row["ply"], row["san"], *step)
            for row, step in zip(eligible_plies, expected_steps)
        ],
    )


def test_quarantine_reports_all_reasons_and_preserves_all_texts(spark, odd, tmp_path):
    input_dir = odd
    sans_by_text_id = defaultdict(list)
    for ply in (
        run_sql(input_dir, load_statement("parse_plies")).sort_by("ply").to_pylist()
    ):
        sans_by_text_id[ply["text_id"]].append(ply["san"])
    games_by_text_id, expected = {
        game["text_id"]: game
        for game in run_sql(input_dir, load_statement("parse_games")).to_pylist()
    }, []
    for text in read_table(input_dir, "pgn_texts").to_pylist():
        reasons, playable_count = {"no_tags": True}, sum(
            fen is not None
            for _, fen in slow_chess.replay(sans_by_text_id[text["text_id"]])
        )
        if game := games_by_text_id.get(text["text_id"]):
            reasons = {
                "no_id": game["game_id"] in ("", "?") or len(game["game_id"]) == 32,
                "no_moves": game["ply_count"] == 0,
                "unknown_month": game["year_month"] == "unknown",
                "unknown_result": game["result"] not in ("1-0", "0-1", "1/2-1/2", "*"),
                "unplayable_move": playable_count < game["ply_count"],
            }
        ply_by_reason = {"unplayable_move": playable_count + 1}
        expected += [
            (text["text_id"], reason, text["corpus_id"], ply_by_reason.get(reason))
            for reason in reasons
            if reasons[reason]
        ]
    assert_same_rows(parsing.pgn_quarantine(spark, input_dir, str(tmp_path)), expected)

    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantined")
    )
    assert_same_rows(
        accepted_df.union(quarantined_df.select(accepted_df.columns)),
        TableReader(spark, input_dir).pgn_texts,
    )
    assert_same_rows(quarantined_df.select("text_id"), {row[:1] for row in expected})
