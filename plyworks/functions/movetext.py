"""Extract the main line, moves and comments from PGN movetext.

Every repeated group in these patterns is possessive, so matching takes linear time and constant stack space
regardless of input length.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.arrays import let
from plyworks.functions.text import WHITESPACE_CHARS, trimmed, replace_line_endings

_HEADER_LINES = r"\A(?:\[[^\r\n]*|[\x00-\x09\x0B\x0C\x0E-\x20]*(?:[\r\n]|\z))*+"

_COMMENT = r"\{[^}]*\}?"
_MOVE_NUMBER = r"[0-9.]*"
_MOVE_START = r"[a-hKQRBNO]"
_TOKEN_PART = f"[^{WHITESPACE_CHARS}{{]"
_NON_MOVE_TEXT = rf"\s+|(?!{_MOVE_NUMBER}{_MOVE_START}){_TOKEN_PART}+"

# Matches one move and any non-move text before it. Group 1 is the move; group 2 is its first comment, if any,
# including the opening brace. Each separator tries the common case first as a fast path.
_PLY = (
    rf"\G(?:[ 0-9.]*|(?:{_NON_MOVE_TEXT}|{_COMMENT})*+{_MOVE_NUMBER})"
    rf"({_MOVE_START}[^{WHITESPACE_CHARS}{{!?]*)"
    rf"(?: (?=\{{)|{_TOKEN_PART}*(?:{_NON_MOVE_TEXT})*+)"
    r"(?:(\{[^}]*)\}?)?"
)

_NO_PARENTHESIS = rf"[^(){{]+|{_COMMENT}"
_PARENTHESIS_OR_TEXT = rf"[()]|(?:{_NO_PARENTHESIS})++"

# Match balanced variations up to this depth. The regex cannot recurse, so each nesting level is expanded explicitly.
_MAX_REGEX_DEPTH = 6
_VARIATION = reduce(
    lambda inner, _: rf"\((?:{_NO_PARENTHESIS}|{inner})*+\)",
    range(_MAX_REGEX_DEPTH),
    "(?!)",
)

# Matches one game: tag lines and blank lines, followed by all lines up to the next tag line.
_GAME_IN_BLOB = r"(?:\[[^\n]*+|[\x00-\x09\x0B-\x20]*+\n)*+(?:(?!\[)[^\n]*+\n?+)*+"


def extract_movetext(pgn: Column | str) -> Column:
    """Return the text after the leading tag and blank lines. Downstream parsing treats line endings as whitespace."""
    return F.substr(pgn, F.length(F.regexp_extract(pgn, _HEADER_LINES, 0)) + 1)


def main_line(movetext: Column) -> Column:
    """Remove variations at any nesting depth from movetext. Parentheses inside comments are treated as plain text.

    A single regex replacement removes typical variations. A slower fold that tracks nesting depth handles the
    rest: deeper nesting, unclosed variations and unmatched closing parentheses.
    """

    def keep_top_level(acc: Column, token: Column) -> Column:
        depth, line = acc["depth"], acc["line"]
        next_depth = F.when(token == "(", depth + 1).when(
            token == ")", F.greatest(depth - 1, F.lit(0))
        )
        next_line = F.when(
            (depth == 0) & ~token.isin("(", ")"), F.concat(line, F.lit(" "), token)
        )
        return F.struct(
            next_depth.otherwise(depth).alias("depth"),
            next_line.otherwise(line).alias("line"),
        )

    def strip_variations(text: Column) -> Column:
        remaining = F.regexp_replace(text, f"({_COMMENT})|{_VARIATION}", "$1 ")
        tokens = F.regexp_extract_all(remaining, F.lit(_PARENTHESIS_OR_TEXT), 0)
        initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("line"))
        stripped = F.aggregate(tokens, initial_state, keep_top_level)["line"]
        return F.when(text.contains("(") | text.contains(")"), stripped).otherwise(text)

    return let(movetext, strip_variations)


def extract_san_moves(line: Column) -> Column:
    """Extract a main line's SAN moves in order, without move numbers or ``!``/``?`` annotations."""
    return F.regexp_extract_all(line, F.lit(_PLY), 1)


def extract_raw_comments(line: Column) -> Column:
    """Extract each move's first comment with its opening brace, or ``''``, aligned with ``extract_san_moves``."""
    return F.regexp_extract_all(line, F.lit(_PLY), 2)


def clean_comment(raw_comment: Column) -> Column:
    """Strip the opening brace, trim, and replace line endings with spaces. Return null if there is no comment."""
    return F.when(
        raw_comment != "",
        replace_line_endings(trimmed(F.substr(raw_comment, F.lit(2))), " "),
    )


def side_to_move(ply: Column) -> Column:
    return F.when(ply % 2 == 0, "black").otherwise("white")


def split_games(text: Column) -> Column:
    """Split PGN text into trimmed, non-empty games wherever a tag line follows moves. Expects LF line endings."""
    games = F.regexp_extract_all(text, F.lit(_GAME_IN_BLOB), 0)
    return F.array_remove(F.transform(games, trimmed), "")
