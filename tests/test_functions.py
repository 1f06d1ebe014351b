"""Tests for the column functions on synthetic data, including boundary values and malformed input."""

import pytest
from pyspark.sql import functions as F

from plyworks.functions import (
    annotations,
    classes,
    fen,
    movetext,
    quality,
    results,
    sampling,
    tags,
)
from plyworks.operators.filters import CorpusFilter, sample_games
from plyworks.operators.material import with_material
from plyworks.operators.parsing import explode_plies, parse_games
from plyworks.runtime.session import create_local_df
from plyworks.schemas import DATED_GAMES
from tests.compare import normalize_rows
from tests.odd_tables import game_row, make_game_text


@pytest.fixture
def check(spark):
    def assert_cases(function, types: str, cases: dict) -> None:
        input_rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        df = spark.createDataFrame(
            input_rows,
            ", ".join(f"c{n} {dtype}" for n, dtype in enumerate(types.split())),
        )
        actual = [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_eval_parsing(check):
    cases = {
        "[%eval 0.29]": 29,
        "[%eval -0.125]": -12,
        "[%eval #3]": 99_997,
        "[%eval 1] [%eval #-2]": -99_998,
    }
    check(
        annotations.eval_cp,
        "string",
        cases | dict.fromkeys(["[%eval +1]", "[%eval #99999999999]", "good", None]),
    )


def test_clock_parsing(check):
    cases = {
        "[%clk 1:02:03]": 3_723_000,
        "[%clk 2:03.5]": 123_500,
        "[%clk 7]": 7000,
        "[%clk 1:30:]": 90_000,
    }
    check(
        annotations.clock_ms,
        "string",
        cases | dict.fromkeys(["[%clk 1::3]", "[%clk 1:2:3:4]", "[%clk 999:0:0]", ""]),
    )


def test_speed_classes(check):
    cases = {
        "28": "ultrabullet",
        "29": "bullet",
        "138+1": "bullet",
        "139+1": "blitz",
        "479+": "rapid",
        "1499": "classical",
    }
    unknown = dict.fromkeys(["-", "", " 60", "60+x", "1+2+3", None], "unknown")
    check(
        lambda time_control: classes.classify_speed(
            classes.estimated_seconds(time_control)
        ),
        "string",
        cases | unknown,
    )
    check(
        classes.increment_ms,
        "string",
        {"180+2": 2000, "x+3": 3000, "180": 0, "-": 0, None: 0},
    )


def test_rating_bands(check):
    cases = {
        (1199, 1200): "<1200",
        (1200, None): "1200-1599",
        (None, 1999): "1600-1999",
        (1600, 2400): "2000-2399",
    }
    cases |= {(2**31 - 1, 2**31 - 1): "2400+", (None, None): "unknown"}
    check(
        lambda white, black: classes.rating_band(classes.game_elo(white, black)),
        "int int",
        cases,
    )


def test_tag_parsing(check):
    cases = {
        '[A "1"]\r[B "say "hi""] \n\n1. e4\n[A "2"]': {"A": "2", "B": 'say "hi"'},
        ' [A "1"]\n[B 2]': {},
        None: None,
    }
    check(tags.tag_map, "string", cases)


def test_game_ids_and_months(check):
    ids = {
        make_game_text(Site="https://chess.example/abc/"): "abc",
        make_game_text(Site="//", GameId="7"): "7",
    }
    check(lambda pgn: tags.game_id(tags.tag_map(pgn)), "string", ids)
    months = {
        make_game_text(UTCDate="2024.12.31", Date="2025.01.01"): "2024-12",
        make_game_text(Date="2024/3"): "2024-3",
        make_game_text(UTCDate="????.??.??", Date="2025.01.01"): "unknown",
    }
    check(lambda pgn: tags.year_month(tags.tag_map(pgn)), "string", months)


def test_main_line_moves(check):
    cases = {
        "1.e4 e5!? $1 2. Qh5+ 0-0 1-0": ["e4", "e5", "Qh5+"],
        "1. e4 (1. d4 {a ) b} (1. c4) d5) 1... e5)Nf3 (Nc3": ["e4", "e5", "Nf3"],
        "{d4} e4{ (c4 }e5 { Nf3": ["e4", "e5"],
        "*": [],
    }
    check(
        lambda text: movetext.extract_san_moves(movetext.main_line(text)),
        "string",
        cases,
    )


def test_very_long_texts_are_parsed_without_truncation(spark):
    moves = (
        "Nf3 { "
        + "prose " * 100_000
        + "[%eval 0.5] } "
        + "(" * 3000
        + "e4"
        + ")" * 3000
        + " Nf6 $1 (d5)" * 20_000
    )
    texts = spark.createDataFrame(
        [('[Note "x"]\n' * 5000 + make_game_text(moves),)], "pgn string"
    )
    totals = explode_plies(parse_games(texts)).selectExpr(
        "count(*)", "max(ply)", "sum(eval_cp)"
    )
    assert normalize_rows(totals) == [(20_001, 20_001, 50)]


def test_fen_normalization_and_endgame_detection(check):
    cases = {
        "8/8 w K - 0 1": "8/8 w K -",
        " 8/8\tb  - e3 9 9": "8/8 b - e3",
        "8/8 w": "8/8 w",
    }
    check(fen.normalized_fen, "string", cases)
    check(
        fen.is_endgame,
        "string",
        {
            "k7/ppp5/PP6/K7 b KQkq -": True,
            "k7/ppp5/PPP5/K7 w": False,
            "8/8 b KQ": False,
        },
    )


def test_material_signatures(spark):
    cases = {
        "kr6/KPR5": ("KRPvKR", True),
        "kq6/KR6": ("KQvKR", False),
        "kb6/KN6": ("KBvKN", True),
        "k/K": ("KvK", True),
    }
    boards = spark.createDataFrame(
        [(board, board) for board in cases], "name string, board string"
    )
    rows = with_material(boards).collect()
    assert {
        row.name: (row.material_signature, row.stronger_is_white) for row in rows
    } == cases


def test_centipawn_loss_and_think_time(check):
    losses = {
        ("white", 50, -250): 300,
        ("black", 50, -250): 0,
        ("black", 20, 400): 380,
        ("white", None, 5): None,
    }
    check(quality.centipawn_loss, "string int int", losses)
    check(quality.is_blunder, "int", {299: False, 300: True, None: None})
    check(
        quality.think_time,
        "int int int",
        {(9000, 4000, 0): 5000, (9000, 10_000, 2000): 1000, (1000, 9000, 0): 0},
    )


def test_outcomes_and_terminations(check):
    check(
        results.outcome,
        "string boolean",
        {("1-0", True): "win", ("1-0", False): "loss", ("*", True): "draw"},
    )
    check(
        results.score,
        "string boolean",
        {("0-1", False): 1.0, ("0-1", True): 0.0, ("1/2-1/2", True): 0.5},
    )
    terminations = {
        ("Time forfeit", "Qh7#"): "mate",
        ("On TIME", "e4"): "timeout",
        ("Normal", None): "resign",
        ("", "e4"): "other",
    }
    check(
        lambda tag, san: results.termination_kind(results.parse_termination(tag), san),
        "string string",
        terminations,
    )


def test_buckets_match_java_string_hash(check):
    check(
        sampling.id_bucket,
        "string",
        {"": 0.0, "abc": 0.96354, "polygenelubricants": 0.16352, "\U0001f600": 0.72899},
    )


def test_smaller_samples_are_subsets_and_out_of_range_rates_keep_all_rows(spark):
    games = spark.range(2000).selectExpr("md5(string(id)) AS game_id")
    ids_10pct, ids_50pct = (
        {row.game_id for row in sample_games(games, rate).collect()}
        for rate in (0.1, 0.5)
    )
    assert (
        ids_10pct < ids_50pct
        and 150 < len(ids_10pct) < 250
        and 900 < len(ids_50pct) < 1100
    )
    assert [sample_games(games, rate).count() for rate in (0.0, 1.0, -1.0)] == [
        2000
    ] * 3


def test_corpus_filter_requires_all_conditions(spark):
    rows = [game_row(f"day {day}", game_date=f"2024-06-0{day}") for day in range(1, 5)]
    rows += [
        game_row("undated"),
        game_row("slow", game_date="2024-06-02", time_control="rapid"),
    ]
    games = create_local_df(spark, rows, DATED_GAMES)
    corpus_filter = CorpusFilter("1600-1999", "blitz", "2024-06-02", "2024-06-03")
    assert normalize_rows(
        games.filter(corpus_filter.condition()).select("game_id")
    ) == [("day 2",), ("day 3",)]
    assert games.filter(CorpusFilter("", "", "", "").condition()).count() == len(rows)
