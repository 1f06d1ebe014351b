"""Brute-force reference implementation of move replay: enumerate all legal moves, then match the SAN against them."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product
from typing import NamedTuple

Square = tuple[int, int]

_ORTHOGONAL_DIRECTIONS = [(1, 0), (-1, 0), (0, 1), (0, -1)]
_DIAGONAL_DIRECTIONS = list(product((1, -1), repeat=2))
_KNIGHT_OFFSETS = [
    (a, b) for a, b in product((1, -1, 2, -2), repeat=2) if abs(a) != abs(b)
]
_PIECE_DIRECTIONS = {
    "R": _ORTHOGONAL_DIRECTIONS,
    "B": _DIAGONAL_DIRECTIONS,
    "Q": _ORTHOGONAL_DIRECTIONS + _DIAGONAL_DIRECTIONS,
    "K": _ORTHOGONAL_DIRECTIONS + _DIAGONAL_DIRECTIONS,
    "N": _KNIGHT_OFFSETS,
}
_CASTLING_ROOK_SQUARES = {"K": (7, 0), "Q": (0, 0), "k": (7, 7), "q": (0, 7)}


def _format_square(square: Square) -> str:
    return "abcdefgh"[square[0]] + str(square[1] + 1)


def _make_initial_board() -> dict[Square, str]:
    ranks = {0: "RNBQKBNR", 1: "P" * 8, 6: "p" * 8, 7: "rnbqkbnr"}
    return {
        (file, rank): piece
        for rank, pieces in ranks.items()
        for file, piece in enumerate(pieces)
    }


def _iter_attacked_squares(
    board: dict[Square, str], origin: Square
) -> Iterator[Square]:
    piece = board[origin]
    for dx, dy in _PIECE_DIRECTIONS.get(piece.upper()) or [
        (offset, 1 if piece == "P" else -1) for offset in (1, -1)
    ]:
        file, rank = origin[0] + dx, origin[1] + dy
        while 0 <= file < 8 and 0 <= rank < 8:
            yield file, rank
            if (file, rank) in board or piece.upper() in "KNP":
                break
            file, rank = file + dx, rank + dy


def _get_threatened_squares(board: dict[Square, str], is_white: bool) -> set[Square]:
    return {
        target
        for origin, piece in board.items()
        if piece.isupper() != is_white
        for target in _iter_attacked_squares(board, origin)
    }


class Move(NamedTuple):
    uci: str
    spellings: set[str]
    after: "Position"


@dataclass
class Position:
    board: dict[Square, str] = field(default_factory=_make_initial_board)
    rights: str = "KQkq"
    skipped: Square | None = None
    quiet_plies: int = 0
    plies: int = 0

    @cached_property
    def moves(self) -> list[Move]:
        """All legal moves from this position."""
        is_white, legal_moves = self.plies % 2 == 0, []
        for move in [*self._piece_moves(is_white), *self._castlings(is_white)]:
            king = next(
                square
                for square, piece in move.after.board.items()
                if piece == ("K" if is_white else "k")
            )
            if king not in _get_threatened_squares(move.after.board, is_white):
                legal_moves.append(move)
        return legal_moves

    def fen(self) -> str:
        ranks = "/".join(
            "".join(self.board.get((file, rank), "1") for file in range(8))
            for rank in range(7, -1, -1)
        )
        for run_length in range(8, 1, -1):
            ranks = ranks.replace("1" * run_length, str(run_length))
        captures = (
            {f"{file}x{_format_square(self.skipped)}" for file in "abcdefgh"}
            if self.skipped
            else set()
        )
        en_passant = (
            _format_square(self.skipped)
            if any(captures & move.spellings for move in self.moves)
            else "-"
        )
        return f"{ranks} {'wb'[self.plies % 2]} {self.rights or '-'} {en_passant} {self.quiet_plies} {self.plies // 2 + 1}"

    def _after(
        self,
        changes: dict[Square, str | None],
        resets: bool,
        skipped: Square | None = None,
    ) -> "Position":
        board = {
            square: piece for square, piece in (self.board | changes).items() if piece
        }
        rights = [
            right
            for right in self.rights
            if not {
                _CASTLING_ROOK_SQUARES[right],
                (4, _CASTLING_ROOK_SQUARES[right][1]),
            }
            & set(changes)
        ]
        return Position(
            board,
            "".join(rights),
            skipped,
            0 if resets else self.quiet_plies + 1,
            self.plies + 1,
        )

    def _piece_moves(self, is_white: bool) -> Iterator[Move]:
        own_pieces = {
            square: piece
            for square, piece in self.board.items()
            if piece.isupper() == is_white
        }
        for origin, piece in own_pieces.items():
            targets = [
                target
                for target in _iter_attacked_squares(self.board, origin)
                if target not in own_pieces
            ]
            if piece.upper() == "P":
                yield from self._pawn_moves(origin, targets, is_white)
                continue
            for target in targets:
                start, is_capture = _format_square(origin), target in self.board
                sans = {
                    piece.upper() + hint + "x" * is_capture + _format_square(target)
                    for hint in ("", *start, start)
                }
                yield Move(
                    start + _format_square(target),
                    sans,
                    self._after({origin: None, target: piece}, is_capture),
                )

    def _pawn_moves(
        self, origin: Square, attacked: list[Square], is_white: bool
    ) -> Iterator[Move]:
        single_push, double_push = (
            (origin[0], origin[1] + (steps if is_white else -steps)) for steps in (1, 2)
        )
        start = _format_square(origin)
        targets = [
            target
            for target in attacked
            if target in self.board or target == self.skipped
        ]
        if single_push not in self.board:
            targets += [single_push] + [double_push] * (
                origin[1] == (1 if is_white else 6) and double_push not in self.board
            )
        for target in targets:
            hints = (
                [start[0] + "x", start + "x"]
                if target in attacked
                else ["", *start, start]
            )
            for promotion in "QRBN" if target[1] in (0, 7) else [""]:
                piece = promotion or "P"
                changes = {origin: None, target: piece if is_white else piece.lower()}
                changes |= (
                    {(target[0], origin[1]): None} if target == self.skipped else {}
                )
                sans = {
                    hint + _format_square(target) + (promotion and f"={promotion}")
                    for hint in hints
                }
                next_position = self._after(
                    changes,
                    resets=True,
                    skipped=single_push if target == double_push else None,
                )
                yield Move(
                    start + _format_square(target) + promotion.lower(),
                    sans,
                    next_position,
                )

    def _castlings(self, is_white: bool) -> Iterator[Move]:
        for right in self.rights:
            (rook_file, rank), step = _CASTLING_ROOK_SQUARES[right], (
                1 if right in "Kk" else -1
            )
            king, rook_target, king_target = (
                (4 + step * steps, rank) for steps in range(3)
            )
            is_clear = all(
                (file, rank) not in self.board
                for file in range(4 + step, rook_file, step)
            )
            if (
                right.isupper() == is_white
                and is_clear
                and not {king, rook_target}
                & _get_threatened_squares(self.board, is_white)
            ):
                placements = {
                    king_target: self.board[king],
                    rook_target: self.board[rook_file, rank],
                }
                next_position = self._after(
                    {king: None, (rook_file, rank): None} | placements, resets=False
                )
                yield Move(
                    _format_square(king) + _format_square(king_target),
                    {"O-O" if step > 0 else "O-O-O"},
                    next_position,
                )


# Positions cache their legal moves, so move prefixes shared between games are computed only once.
START_POSITION = Position()


def replay(sans: list[str]) -> list[tuple[str, str | None]]:
    """Return each move's UCI and preceding FEN, or ``("", None)`` from the first illegal or ambiguous move onward."""
    position, steps = START_POSITION, []
    for san in sans:
        matches = [
            move for move in position.moves if san.rstrip("+#") in move.spellings
        ]
        if len(matches) != 1:
            break
        steps.append((matches[0].uci, position.fen()))
        position = matches[0].after
    return steps + [("", None)] * (len(sans) - len(steps))
