"""Parse Forsyth-Edwards Notation (FEN) positions and compute material statistics."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.text import WHITESPACE_CHARS

START_POSITION = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq -"

# Opening book depth in plies, and the maximum piece count for an endgame, including kings.
BOOK_PLIES = 12
ENDGAME_PIECES = 7

# Conventional piece values in pawns. Key order determines the piece order in material signatures.
PIECE_VALUES = {"Q": 9, "R": 5, "B": 3, "N": 3, "P": 1}

_PIECE_LETTERS = "KQRBNPkqrbnp"
_NEXT_PIECE = f"[^{WHITESPACE_CHARS}{_PIECE_LETTERS}]*[{_PIECE_LETTERS}]"


def normalized_fen(fen: Column) -> Column:
    """Return the first four FEN fields joined by single spaces, dropping the move counters."""
    is_single_spaced = fen.rlike(r"\A[!-~]+ [!-~]+ [!-~]+ [!-~]+(?![^ ])")
    fields = F.regexp_extract_all(fen, F.lit(r"\S+"), 0)
    return F.when(is_single_spaced, F.substring_index(fen, " ", 4)).otherwise(
        F.array_join(F.slice(fields, 1, 4), " ")
    )


def in_book(ply: Column, book_plies: int = BOOK_PLIES) -> Column:
    return ply <= book_plies


def piece_placement(fen: Column) -> Column:
    """Extract the piece placement, the first FEN field."""
    return F.regexp_extract(fen, r"\S+", 0)


def _count_piece(placement: Column, letter: str) -> Column:
    return F.octet_length(placement) - F.octet_length(
        F.replace(placement, F.lit(letter))
    )


def piece_count(placement: Column) -> Column:
    """Count the pieces in a placement, including kings."""
    return F.length(placement) - F.length(F.translate(placement, _PIECE_LETTERS, ""))


def is_endgame(fen: Column) -> Column:
    """Check whether one to seven pieces remain. The regex stops at the eighth piece, so most rows are cheap."""

    def has_min_pieces(count: int) -> Column:
        return fen.rlike(r"\A\s*" + _NEXT_PIECE * count)

    return ~has_min_pieces(ENDGAME_PIECES + 1) & has_min_pieces(1)


def side_pieces(placement: Column, white: bool) -> Column:
    """Return one side's pieces as a string such as ``KRPP``."""
    runs = [
        F.repeat(
            F.lit(piece), _count_piece(placement, piece if white else piece.lower())
        )
        for piece in PIECE_VALUES
    ]
    return F.concat(F.lit("K"), *runs)


def material_value(placement: Column, white: bool) -> Column:
    """Return one side's total material value in pawns."""
    subtotals = (
        _count_piece(placement, piece if white else piece.lower()) * value
        for piece, value in PIECE_VALUES.items()
    )
    return reduce(add, subtotals)


def material_balance(placement: Column) -> Column:
    """Return White's material value minus Black's."""
    return material_value(placement, white=True) - material_value(
        placement, white=False
    )


def stronger_is_white(balance: Column) -> Column:
    """Check whether White is the stronger side by material. Ties go to White."""
    return balance >= 0


def material_signature(
    white_pieces: Column, black_pieces: Column, balance: Column
) -> Column:
    """Build a colour-independent signature such as ``KRPvKR``: stronger side first, ties broken alphabetically."""
    white_first = (balance > 0) | ((balance == 0) & (white_pieces <= black_pieces))
    separator = F.lit("v")
    return F.when(
        white_first, F.concat(white_pieces, separator, black_pieces)
    ).otherwise(F.concat(black_pieces, separator, white_pieces))
