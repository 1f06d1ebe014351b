"""Render stored games as PGN text."""

from pyspark.sql import DataFrame

from plyworks.operators.games import collect_move_lists, join_game_columns
from plyworks.schemas import GAME_KEY

# PGN tags in output order, mapped to their source columns.
_TAGS = {
    "Event": "corpus_id",
    "GameId": "game_id",
    "Result": "result",
    "WhiteElo": "white_elo",
    "BlackElo": "black_elo",
    "ECO": "eco",
    "Opening": "opening_name",
    "Termination": "termination",
}


def render_pgn(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Render each valid game as a ``pgn`` string: tags, a blank line and movetext. Null tags are omitted."""
    move_lists = join_game_columns(
        collect_move_lists(plies, "san"),
        games,
        *(name for name in _TAGS.values() if name not in GAME_KEY),
    )
    tag_lines = ", ".join(
        f"""'[{tag} "' || {column} || '"]'""" for tag, column in _TAGS.items()
    )
    numbered_moves = "transform(moves, move -> if(move.ply % 2 = 0, '', (move.ply + 1L) DIV 2 || '. ') || move.san)"
    return move_lists.selectExpr(
        "corpus_id",
        "game_id",
        rf"concat_ws('\n', {tag_lines}, '', concat_ws(' ', {numbered_moves}, result)) AS pgn",
    )
