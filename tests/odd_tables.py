"""Small input tables for tests. All data is synthetic, and much of it is deliberately corrupted."""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql.pandas.types import to_arrow_schema

from plyworks.functions.fen import START_POSITION
from plyworks.schemas import INPUT_TABLES

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

# With this skew threshold, the longer edge-case games count as skewed and the shorter ones do not.
SMALL_ROW_LIMIT = "40"

CORPUS_IDS = ["plain", "007", "", "a/b c=%2F {x}[y]*+~", "é\U0001f600"]
RESULTS = ["1-0", "0-1", "1/2-1/2"] * 4 + ["*", "1-0 ", "½-½"]
ENDGAMES = [
    "8/8/8/8/8/4k3/4P3/4K3 w - -",
    "3rk3/8/8/8/8/8/3R4/4K3 w - -",
    "4k3/5n2/8/8/8/8/3B4/4K3 b - -",
    "4k3/5b2/8/8/8/8/3N4/4K3 b - -",
    "3rk3/8/8/8/8/8/8/4K3 w - -",
    "4k3/8/8/8/8/8/8/3RK3 w - -",
    "4k3/ppp5/8/8/8/2N5/1Q6/4K3 w - -",
    "QQ/xyz/8 w - -",
]
BROKEN_FENS = [
    "",
    "  ",
    "8/8 w",
    "8/8/8/8/8/8/8/8 w - - 0 1",
    "4k3/pppp4/8/8/8/2N5/1Q6/4K3 w - -",
]


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(list(rows.get(name, [])), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def game_row(game_id: str, **values) -> dict:
    defaults = dict(
        corpus_id="club",
        result="1-0",
        eco="C20",
        opening_name="Open game",
        white_elo=1710,
        black_elo=1640,
    )
    defaults |= dict(
        time_control="blitz",
        termination="Normal",
        ply_count=0,
        year_month="2024-06",
        rating_band="1600-1999",
    )
    return defaults | {"game_id": game_id} | values


def make_ply_row(game_id: str, ply: int, **values) -> dict:
    defaults = dict(
        corpus_id="club", side="white" if ply % 2 else "black", san="e4", uci=""
    )
    return defaults | {"game_id": game_id, "ply": ply} | values


def make_game_text(moves: str = "1. e4 e5", **tags: str) -> str:
    return (
        "".join(
            f'[{key} "{value}"]\n'
            for key, value in ({"Event": "Club night"} | tags).items()
        )
        + f"\n{moves}"
    )


def make_text_rows(texts: Iterable[str | None], corpus_id: str = "club") -> list[dict]:
    return [
        dict(text_id=n, corpus_id=corpus_id, received_at=BASE_TIMESTAMP, pgn=text)
        for n, text in enumerate(texts)
    ]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    games, plies = _generate_games_and_plies(rng)
    texts = [_generate_pgn_text(rng) for _ in range(150)] + [
        None,
        "",
        " \n",
        "1. e4 e5",
        "[Event unquoted]\n\n1. e4",
    ]
    delays = [timedelta(hours=hours) for hours in (0, 1, 1, 24, 25, 900)] + [
        timedelta(hours=24, microseconds=1)
    ]
    return {
        "games": games,
        "plies": plies,
        "pgn_texts": [
            row
            | {
                "corpus_id": rng.choice(CORPUS_IDS),
                "received_at": BASE_TIMESTAMP + rng.choice(delays),
            }
            for row in make_text_rows(texts + texts[:40])
        ],
        "pgn_files": _generate_pgn_files(rng, [text for text in texts if text]),
        "corpora": _CORPORA,
        "analysis_requests": _REQUESTS,
        "job_runs": _RUNS,
    }


def _generate_games_and_plies(rng: random.Random) -> tuple[list[dict], list[dict]]:
    games, plies, sequences = [], [], []
    for index in range(170):
        game_id = (
            rng.choice(["?", "", "g1", "\U0001f600", "\uffff", " g1"])
            if index % 7 == 0
            else f"{index} game"
        )
        key = {"corpus_id": rng.choice(CORPUS_IDS), "game_id": game_id}
        is_copy = sequences and index % 3 == 0
        moves = (
            rng.choice(sequences)[: rng.choice([99, 99, 48, 40])]
            if is_copy
            else _generate_move_sequence(rng)
        )
        sequences.append(moves)
        game = _generate_game_row(rng, len(moves)) | key
        games += [game] * rng.choice([1] * 12 + [0, 2]) + [
            game | {"white_elo": None}
        ] * (index % 29 == 0)
        rows = [
            _generate_ply_row(rng, ply, *move) | key
            for ply, move in enumerate(moves, 1)
        ]
        plies += _corrupt_rows(rng, rows)
    rng.shuffle(plies)
    return games, plies


def _generate_game_row(rng: random.Random, ply_count: int) -> dict:
    return game_row(
        "",
        result=rng.choice(RESULTS),
        eco=rng.choice(["A00", "A00", "B12", "B12", "a00", "E99", "?", ""]),
        opening_name=rng.choice(["Open", "Open", "open ", 'Say "é"', ""]),
        white_elo=rng.choice([1500, 1500, 1499, 1650, 2400, None, INT_MAX]),
        black_elo=rng.choice([1500, 1500, 1600, 900, 2000, None, INT_MIN]),
        time_control=rng.choice(["blitz", "blitz", "rapid", "unknown"]),
        termination=rng.choice(
            ["Normal", "NORMAL", "normal ", "Time forfeit", "OverTIME", ""]
        ),
        ply_count=rng.choice([ply_count] * 8 + [0, INT_MAX]),
        year_month=rng.choice(
            [
                "2023-11",
                "2023-12",
                "2024-01",
                "2024-03",
                "2024-3",
                "2024-13",
                "unknown",
                "",
            ]
        ),
        rating_band=rng.choice(["1600-1999", "1600-1999", "<1200", "2400+"]),
    )


def _generate_move_sequence(rng: random.Random) -> list[tuple[str, str]]:
    """Generate a random walk over a small set of synthetic positions, with transpositions, repeats and shortcuts."""
    moves, position_id = [], 0
    for ply in range(1, rng.choice([0, 1, 6, 14, 24, 45, 58, 58]) + 1):
        move_index = rng.choice([0, 0, 0, 0, 1, 2]) if ply < 14 else rng.randrange(5)
        position = (
            f"rnbqkbnr/{position_id}/RNBQKBNR w KQkq -"
            if position_id
            else START_POSITION
        )
        if ply > 48 or rng.random() < 0.02:
            position = (
                moves[-1][0] if moves and rng.random() < 0.4 else rng.choice(ENDGAMES)
            )
        moves.append((position, ["e4", "d4", "Nf3", "Qh7#", "é\U0001f600"][move_index]))
        position_id = (position_id + [1, 2, 3, -1, 17][move_index]) % 150
    return moves


def _generate_ply_row(rng: random.Random, ply: int, position: str, san: str) -> dict:
    fen = f"{position} {rng.randrange(3)} {ply}"
    evaluations = [
        0,
        0,
        20,
        -20,
        100,
        -100,
        101,
        299,
        300,
        300,
        -300,
        500,
        -900,
        1200,
        99_000,
        99_998,
        -99_997,
        None,
    ]
    return make_ply_row("", ply, san=san) | {
        "fen_before": rng.choice(
            [fen] * 40 + [f" {fen}", fen.replace(" ", " \t"), position, f"{position}\n"]
        ),
        "eval_cp": rng.choice(evaluations * 4 + [INT_MAX, INT_MIN, 100_001]),
        "clock_ms": rng.choice(
            [0, 9_999, 10_000, 45_000, 60_000, 200_000, 600_000, None] * 4
            + [-5, INT_MAX, INT_MIN]
        ),
    }


def _corrupt_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    if not rows:
        return rows
    target_row = rng.choice(rows)
    other_rows = [row for row in rows if row is not target_row]
    corrupted_variants = [
        rows * 2,
        rows + [target_row] * 50,
        other_rows,
        rows + [target_row | {"uci": "a1a1"}],
        other_rows
        + [
            target_row | {"eval_cp": 5, "clock_ms": None},
            target_row | {"eval_cp": None, "clock_ms": 5},
        ],
        other_rows + [target_row | {"side": "White"}],
        other_rows + [target_row | {"fen_before": None}],
        other_rows + [target_row | {"fen_before": rng.choice(BROKEN_FENS)}],
        rows
        + [
            target_row | {"ply": ply}
            for ply in rng.choice([(0, -1), (INT_MAX, INT_MAX - 1), (INT_MIN,)])
        ],
        [row | {"fen_before": None} for row in rows],
        [row | {"eval_cp": None} for row in rows],
    ]
    return rng.choice(corrupted_variants + [rows] * 14)


_TAG_VALUES = {
    "Site": ["https://chess.example/g1", "x/g2//", "g4", "?", "///", "", "\U0001f600"]
    + [f"x/t{n}" for n in range(40)],
    "GameId": ["g5", "", "?", "7"],
    "White": ["Ann", "Ann", "ann", "Bo", "Cy", "Di", "?", "", "\uffff"],
    "Black": ["Ann", "Bo", "Bo", "Cy", "Di", "Ed ", "\U0001f600"],
    "Result": RESULTS,
    "UTCDate": ["2025.01.01"] * 12
    + ["2024.12.31", "2025.02.30", "2025-01-02", "????.??.??", "2025..05", "2025.", ""],
    "Date": ["2025/01/03", "2025.1.3", "25.01.03", "2025.01x"],
    "UTCTime": [
        "00:00:00",
        "00:30:00",
        "01:00:00",
        "01:30:01",
        "02:00:00",
        "23:45:00",
        "24:00:00",
        "1:00:00",
        "00:00:60",
    ],
    "WhiteElo": [
        "1199",
        "1700",
        "1700",
        " +1600\t",
        "1700.5",
        "?",
        "2147483647",
        "2147483648",
        "-3",
        "١٢٣",
    ],
    "BlackElo": ["1200", "1599", "1900", "2147483647", "", "0"],
    "ECO": ["A00", "B12", "C42", "?", ""],
    "Opening": [
        "Open",
        'Say "hi"] there',
        "a\\b",
        " padded ",
        "line\u2028break",
        "{brace",
    ],
    "TimeControl": ["300+0"] * 8
    + [
        "28",
        "29",
        "139+1",
        "300+",
        "300++",
        "+5",
        "1+2+3",
        "-",
        "60+-1",
        " 60",
        "x+2",
        "1+2147483647",
    ],
    "Termination": ["Normal", "Time forfeit"],
}
_MALFORMED_TAGS = [
    ' [ECO "X"]',
    '[ECO "X"] x',
    '[ECO"X"]',
    '[E-CO "X"]',
    '[ECO "]',
    '[eco\t "x"] \t',
    '[ECO "D10"]',
]
_LEGAL_MOVES = "1.e4 e5 2. Nf3 Nc6 3.Bb5!? a6 4...Bxc6 dxc6 O-O f6? d4 exd4 Nxd4 c5 Nb3 Qxd1 Rxd1".split()
_MOVETEXT_NOISE = [
    *[
        "$1",
        "0-0",
        ";",
        "12...",
        "1-0",
        "}",
        "z9",
        "\n",
        "\t",
        "\x0b",
        "\x01",
        "!",
        "e9?!x",
        "\u00a0e4",
        "a}b",
    ],
    *[
        "(",
        ")",
        ")",
        "(1... c5 { [%eval 9] (prose } 2. Nf3 (2. c3 (d5)))",
        "()",
        "{",
        "{}",
        "{ \x01a\nb) }",
    ],
    '\n[Result "0-1"]\n',
]
_COMMENT_ANNOTATIONS = [
    *[
        "[%eval 0.29]",
        "[%eval -0.125]",
        "[%eval 1.005]",
        "[%eval\t-3]",
        "[%eval #3]",
        "[%eval #-0]",
        "[%eval +1]",
    ],
    *[
        "[%eval .5]",
        "[%eval #99999999999]",
        "[%eval #2147483647]",
        "[%eval 99999999999]",
        "[%EVAL 1]",
        "[%eval 1 ]",
    ],
    *[
        "[%clk 0:03:00]",
        "[%clk 0:02:41]",
        "[%clk 0:02:59.9995]",
        "[%clk 1:30:]",
        "[%clk 7]",
        "[%clk  .5:1.]",
    ]
    * 3,
    *[
        "[%clk :30]",
        "[%clk 1::2]",
        "[%clk 1:2:3:4]",
        "[%clk 1.2.3]",
        "[%clk :]",
        "[%clk 999:00:00]",
        "[%clk x]",
        "# a",
    ],
]


def _generate_pgn_text(rng: random.Random) -> str:
    tags = {
        key: rng.choice(values)
        for key, values in _TAG_VALUES.items()
        if rng.random() < 0.88
    }
    tokens, noise_rate = [], rng.choice([0, 0.05, 0.3])
    for move in _LEGAL_MOVES[: rng.choice([0, 1, 2, 9, 17, 17])]:
        tokens += [
            move,
            *(rng.choices(_MOVETEXT_NOISE) if rng.random() < noise_rate else []),
        ]
        tokens += [
            f"{{ {' '.join(rng.choices(_COMMENT_ANNOTATIONS, k=2))} }}"
        ] * rng.choice([0, 1, 1, 1, 2])
    moves = "".join(
        token + ("" if rng.random() < noise_rate else " ") for token in tokens
    )
    text = make_game_text(moves, **tags).replace(
        "\n\n", f"\n{rng.choice(_MALFORMED_TAGS + [''] * 20)}\n", 1
    )
    return text.replace("\n", rng.choice(["\n", "\n", "\r\n", "\r"]))


def _generate_pgn_files(rng: random.Random, texts: list[str]) -> list[dict]:
    def make_payload() -> bytes:
        separators = [
            "\n\n",
            "\n\n",
            "\r\n\r\n",
            "\r\r",
            "\n\r",
            "\n\n\n",
            "\n",
            "\r\n",
            "\n \n",
        ]
        prefix = rng.choice(
            ["", "", "\ufeff", "\ufeff\ufeff", "Some prose.\n\n", "\n\n"]
        )
        return (
            prefix
            + "".join(text + rng.choice(separators) for text in rng.choices(texts, k=6))
        ).encode()

    invalid_utf8 = b"\xe9 \xff\xfe \xe2\x82 \xf0\x9f\x98 \xc0\xaf \xed\xa0\x80 \xf4\x90\x80\x80 \xe0\x80"
    malformed_payload = b'[Event "%b"]\n\n1. e4 \xc3' % invalid_utf8
    plain = [make_payload() for _ in range(12)] + [
        b"",
        b" \r\n",
        b"<html>Not found</html>",
        malformed_payload,
    ]
    plain += [make_game_text().encode("utf-16"), zstandard.compress(make_payload())]
    compressed = [zstandard.compress(make_payload()) for _ in range(8)]
    compressed += [
        compressed[0] + compressed[1],
        compressed[2] + compressed[3][:-4],
        compressed[4] + b"x",
        make_payload(),
        b"",
    ]
    files = [(rng.choice(["same.pgn", "../é *.ZST"]), data) for data in plain]
    files += [("_a b.zst", data) for data in compressed]
    corpus_ids = [*CORPUS_IDS, "unknown source", "unlisted"]
    return [
        dict(
            file_id=n - 1,
            corpus_id=corpus_ids[n % len(corpus_ids)],
            object_key=key,
            received_at=BASE_TIMESTAMP,
            payload=data,
        )
        for n, (key, data) in enumerate(files)
    ]


_CORPORA = [
    dict(
        corpus_id=CORPUS_IDS[0],
        source_type="monthly",
        dump_month="2024-01",
        sample_rate=float("nan"),
        replay=True,
    ),
    dict(
        corpus_id=CORPUS_IDS[1],
        source_type="monthly",
        rating_band="",
        sample_rate=0.1,
        date_to="",
        replay=True,
    ),
    dict(
        corpus_id=CORPUS_IDS[2],
        source_type="upload",
        time_control="blitz",
        date_from="2025-01-01",
        sample_rate=1.0,
    ),
    dict(
        corpus_id=CORPUS_IDS[3],
        source_type="upload",
        date_from="2025-01-02",
        date_to="2025-02-30",
        replay=True,
    ),
    dict(
        corpus_id=CORPUS_IDS[4],
        source_type="monthly",
        rating_band="1600-1999",
        sample_rate=-1.0,
        replay=False,
    ),
    dict(corpus_id="unknown source", source_type="ftp", replay=True),
    dict(corpus_id="no files", source_type="upload"),
    dict(corpus_id="no source"),
]

_REQUESTS = [
    dict(
        request_id=9,
        job_id="again",
        corpus_id=CORPUS_IDS[0],
        jobs="positions",
        min_reach=10**6,
    ),
    dict(request_id=1, corpus_id=CORPUS_IDS[0]),
    dict(
        request_id=2,
        job_id="",
        corpus_id=CORPUS_IDS[1],
        jobs=" Tricky,POSITIONS ,tricky,all",
        min_support=3,
    ),
    dict(
        request_id=3,
        job_id="again",
        corpus_id=CORPUS_IDS[2],
        jobs="nonsense",
        book_plies=12,
        min_reach=2,
    ),
    dict(
        request_id=4,
        job_id="done",
        corpus_id=CORPUS_IDS[3],
        jobs="summary,positions",
        book_plies=-5,
        min_reach=0,
    ),
    dict(request_id=5, job_id="rejected"),
    dict(request_id=6, corpus_id="no files"),
    dict(request_id=7, job_id="done", corpus_id="no source"),
]

_RUNS = [
    dict(
        job_id=job_id,
        corpus_id=corpus_id,
        job_type=job_type,
        status=status,
        finished_at_ms=finished_at_ms,
    )
    | dict(spark_application="", started_at_ms=0)
    for job_id, corpus_id, job_type, status, finished_at_ms in [
        (CORPUS_IDS[0], CORPUS_IDS[0], "analysis", "succeeded", 5),
        (CORPUS_IDS[0], CORPUS_IDS[0], "analysis", "failed", 5),
        ("", CORPUS_IDS[1], "analysis", "Succeeded", 5),
        ("again", CORPUS_IDS[2], "ingestion", "succeeded", 5),
        ("done", CORPUS_IDS[3], "analysis", "failed", 4),
        ("done", CORPUS_IDS[3], "analysis", "succeeded", 5),
        ("done", CORPUS_IDS[3], "analysis", "succeeded", 5),
        ("done", "no source", "analysis", "succeeded", 5),
    ]
]
