"""Parse raw PGN text into games and plies.

Parsing uses only row-wise Spark expressions, so it needs no shuffle and supports streaming DataFrames. The
parsers take a DataFrame with a ``pgn`` column and pass the other columns through.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import annotations, classes, movetext, tags
from plyworks.functions.arrays import prevent_inlining
from plyworks.functions.board import replay_moves
from plyworks.functions.quality import think_time
from plyworks.functions.results import UNFINISHED
from plyworks.functions.text import decode_utf8
from plyworks.schemas import GAME_KEY


@cache
def _tag_map_column() -> Column:
    return prevent_inlining(tags.tag_map("pgn"))


@cache
def _header_columns() -> dict[str, Column]:
    header = F.col("tags")
    passthrough_tags = {
        "eco": "ECO",
        "opening_name": "Opening",
        "termination": "Termination",
    }
    return {
        "game_id": tags.game_id(header),
        "result": F.expr(f"coalesce(tags['Result'], '{UNFINISHED}')"),
        **{
            name: F.expr(f"coalesce(tags['{key}'], '')")
            for name, key in passthrough_tags.items()
        },
        "white": header["White"],
        "black": header["Black"],
        "white_elo": tags.int_tag(header, "WhiteElo"),
        "black_elo": tags.int_tag(header, "BlackElo"),
        "estimated_seconds": classes.estimated_seconds(header["TimeControl"]),
        "increment_ms": classes.increment_ms(header["TimeControl"]),
        "year_month": tags.year_month(header),
        "game_date": tags.game_date(header),
        "start": tags.start_time(header),
        "line": movetext.main_line(movetext.extract_movetext("pgn")),
    }


@cache
def _derived_columns() -> dict[str, Column]:
    elo = classes.game_elo(F.col("white_elo"), F.col("black_elo"))
    return {
        "time_control": classes.classify_speed(F.col("estimated_seconds")),
        "game_elo": elo,
        "rating_band": classes.rating_band(elo),
        "sans": movetext.extract_san_moves(F.col("line")),
    }


@cache
def _ply_columns() -> dict[str, Column]:
    comment = F.col("move.comments")
    return {
        "ply": F.expr("index + 1"),
        "side": movetext.side_to_move(F.expr("index + 1")),
        "san": F.expr("move.sans"),
        "uci": F.expr("coalesce(move.steps.uci, '')"),
        "fen_before": F.expr("move.steps.fen_before"),
        "move_comment": movetext.clean_comment(comment),
        "eval_cp": annotations.eval_cp(comment),
        "clock_ms": annotations.clock_ms(comment),
    }


def with_tags(texts: DataFrame, keep_untagged: bool = False) -> DataFrame:
    """Add a ``tags`` map column. Texts without a tag line aren't games and are dropped unless ``keep_untagged`` is set."""
    return (texts if keep_untagged else texts.filter(tags.has_tags("pgn"))).withColumn(
        "tags", _tag_map_column()
    )


def explode_tags(texts: DataFrame) -> DataFrame:
    """Return one row per text and tag, with ``tag_key`` and ``tag_value``."""
    return (
        with_tags(texts)
        .selectExpr("*", "explode(tags) AS (tag_key, tag_value)")
        .drop("tags")
    )


def parse_games(texts: DataFrame, keep_untagged: bool = False) -> DataFrame:
    """Parse each text into game-level columns, dropping those without a tag line unless ``keep_untagged`` is set.

    In addition to the games table columns, the output includes the players (``white``, ``black``), ``start``,
    ``game_elo``, ``estimated_seconds``, ``increment_ms``, the main ``line`` and its moves (``sans``).
    Column pruning ensures that only the selected columns are computed.
    """
    games = (
        with_tags(texts, keep_untagged)
        .withColumns(_header_columns())
        .withColumns(_derived_columns())
    )
    return games.withColumn("ply_count", F.size("sans"))


def explode_plies(parsed_games: DataFrame, replay: Column | bool = False) -> DataFrame:
    """Explode parsed games into one row per move, with the plies table columns and ``move_comment``.

    ``replay`` controls, globally or per game, whether moves are replayed on a board to populate ``uci`` and
    ``fen_before``. Passing a Python ``False`` avoids starting Python workers.
    """
    if replay is False:
        steps = F.expr(
            "cast(array() AS array<struct<uci: string, fen_before: string>>)"
        )
    else:
        steps = replay_moves(F.when(F.lit(replay), F.col("sans")))
    move_lists = parsed_games.withColumns(
        {"comments": movetext.extract_raw_comments(F.col("line")), "steps": steps}
    )
    moves = move_lists.selectExpr(
        "*", "posexplode(arrays_zip(sans, comments, steps)) AS (index, move)"
    )
    return moves.withColumns(_ply_columns()).drop(
        "pgn", "tags", "line", "sans", "comments", "steps", "index", "move"
    )


def parse_move_annotations(texts: DataFrame) -> DataFrame:
    """Extract each move's ``ply``, ``eval_cp`` and ``clock_ms`` from the comments, without parsing tags or moves."""
    comments = movetext.extract_raw_comments(_header_columns()["line"])
    moves = texts.filter(tags.has_tags("pgn")).select(
        "*", F.posexplode(comments).alias("ply", "comment")
    )
    annotation_cols = {
        "eval_cp": annotations.eval_cp(F.col("comment")),
        "clock_ms": annotations.clock_ms(F.col("comment")),
    }
    return moves.withColumns({"ply": F.expr("ply + 1"), **annotation_cols}).drop(
        "pgn", "comment"
    )


def compute_think_times(texts: DataFrame) -> DataFrame:
    """Compute each move's ``think_ms`` as the decrease in the mover's clock plus the increment.

    The stored tables keep only the speed class, so the increment has to come from the raw text.
    """
    clocks = F.transform(
        movetext.extract_raw_comments(F.col("line")), annotations.clock_ms
    )
    games_with_clocks = (
        parse_games(texts)
        .withColumn("clocks", prevent_inlining(clocks))
        .filter("size(clocks) > 2")
    )
    clock_pairs = games_with_clocks.selectExpr(
        "*",
        "slice(clocks, 1, size(clocks) - 2) AS earlier",
        "slice(clocks, 3, size(clocks)) AS later",
    ).selectExpr("*", "posexplode(arrays_zip(earlier, later)) AS (index, clock)")
    moves = clock_pairs.select(
        *(name for name in texts.columns if name != "pgn"),
        F.expr("index + 3 AS ply"),
        movetext.side_to_move(F.expr("index + 3")).alias("side"),
        "increment_ms",
        think_time(
            F.col("clock.earlier"), F.col("clock.later"), F.col("increment_ms")
        ).alias("think_ms"),
    )
    return moves.filter("think_ms IS NOT NULL")


def split_blobs(files: DataFrame) -> DataFrame:
    """Split each uncompressed ``payload`` into games wherever a tag line follows movetext.

    Splitting is lenient to support hand-edited uploads: it requires neither blank lines nor Event tags. Adds
    ``game_no`` (1-based) and ``pgn``.
    """
    game_texts = F.posexplode(
        movetext.split_games(decode_utf8(F.col("payload")))
    ).alias("game_no", "pgn")
    return (
        files.select("*", game_texts)
        .withColumn("game_no", F.expr("game_no + 1"))
        .drop("payload")
    )


def get_latest_versions(parsed_games: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each game's most recently received text, plus its number of ``deliveries``.

    Uses an aggregation, so skewed ids are partially aggregated before the shuffle and streaming input is supported.
    """
    latest_sql = (
        f"max(struct({', '.join(['received_at', 'text_id', *columns])})) AS newest"
    )
    latest_versions = parsed_games.groupBy(*GAME_KEY).agg(
        F.expr(latest_sql), F.expr("count(*) AS deliveries")
    )
    return latest_versions.select(*GAME_KEY, "newest.*", "deliveries")
