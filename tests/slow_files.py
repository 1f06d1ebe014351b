"""Reference implementation of reading and ingesting archived files, in plain Python and DuckDB."""

from collections import defaultdict
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql.pandas.types import to_arrow_schema

from plyworks.queries.statements import prepend_ctes
from plyworks.schemas import PGN_TEXTS
from tests.compare import read_table, run_sql

TRIM_CHARS = bytes(range(33)).decode()


def decode(payload: bytes) -> str:
    return (
        payload.decode(errors="replace")
        .removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )


def decompress(payload: bytes) -> bytes | None:
    content = b""
    while payload:
        decompressor = zstandard.ZstdDecompressor().decompressobj()
        try:
            content += decompressor.decompress(payload)
        except zstandard.ZstdError:
            return None
        if not decompressor.eof:
            return None
        payload = decompressor.unused_data
    return content


def split_at_event_tags(payload: bytes) -> list[str]:
    first, *rest = decode(payload).split("\n\n[Event ")
    return [
        text
        for chunk in [first, *(f"[Event {part}" for part in rest)]
        if (text := chunk.strip(TRIM_CHARS))
    ]


def scan_game_texts(folder: str) -> list[dict]:
    """Return one row per game text in the folder's archived files."""
    texts = []
    for file in read_table(folder, "pgn_files").to_pylist():
        content = (
            decompress(file["payload"])
            if file["object_key"].endswith(".zst")
            else file["payload"]
        )
        texts += [file | {"pgn": text} for text in split_at_event_tags(content or b"")]
    return [text | {"text_id": text_id} for text_id, text in enumerate(texts)]


@cache
def parsed(folder: str) -> list[dict]:
    """Parse the archived files into games, each with its ``file_id``, ``game_date`` and list of ``plies``."""
    texts = scan_game_texts(folder)
    table = pa.Table.from_pylist(texts, to_arrow_schema(PGN_TEXTS))
    date_expr = r"regexp_extract(coalesce(tags['UTCDate'], tags['Date']), '^\d{4}[./-]\d\d[./-]\d\d$')"
    games_sql = f"""SELECT parse_games.*, translate(nullif({date_expr}, ''), './', '--') AS game_date
                FROM parse_games JOIN tagged_texts USING (text_id)"""
    plies_sql = "FROM parse_plies JOIN parse_annotations USING (text_id, ply)"
    plies = defaultdict(list)
    for row in (
        run_sql(folder, prepend_ctes(plies_sql), pgn_texts=table)
        .sort_by("ply")
        .to_pylist()
    ):
        plies[row["text_id"]].append(row)
    rows = run_sql(folder, prepend_ctes(games_sql), pgn_texts=table).to_pylist()
    return [
        row
        | {"file_id": texts[row["text_id"]]["file_id"], "plies": plies[row["text_id"]]}
        for row in rows
    ]


def bucket(game_id: str) -> float:
    code_units = memoryview(game_id.encode("utf-16-le")).cast("H")
    hash_code = sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))
    return ((hash_code + 2**31) % 2**32 - 2**31) % 100_000 / 100_000


def get_filter_failures(game: dict, corpus: dict) -> dict[str, bool]:
    """Map each corpus filter to whether it rejects the game."""
    rate = corpus["sample_rate"] or 0
    game_date = game["game_date"]
    date_from = corpus["date_from"]
    date_to = corpus["date_to"]
    return {
        "rating_band": corpus["rating_band"] not in (None, "", game["rating_band"]),
        "time_control": corpus["time_control"] not in (None, "", game["time_control"]),
        "date_from": bool(date_from) and (game_date is None or game_date < date_from),
        "date_to": bool(date_to) and (game_date is None or game_date > date_to),
        "sample_rate": 0 < rate < 1 and bucket(game["game_id"]) >= rate,
    }


def join_games_with_corpora(folder: str) -> list[tuple[dict, dict]]:
    """Inner join the parsed games to the corpora table on ``corpus_id``, returning (game, corpus) pairs."""
    corpora = {
        row["corpus_id"]: row for row in read_table(folder, "corpora").to_pylist()
    }
    return [
        (game, corpora[game["corpus_id"]])
        for game in parsed(folder)
        if game["corpus_id"] in corpora
    ]


def kept(
    folder: str,
    source_types: list[str],
    replayed_only: bool = False,
    use_dates: bool = False,
) -> list[dict]:
    """Return the parsed games that pass their corpus's filters."""
    return [
        game
        for game, corpus in join_games_with_corpora(folder)
        if corpus["source_type"] in source_types
        and (corpus["replay"] or not replayed_only)
        if not any(
            fails
            for name, fails in get_filter_failures(game, corpus).items()
            if use_dates or "date_" not in name
        )
    ]
