"""Column functions that replay a game's SAN moves to produce UCI moves and FEN positions.

Each move depends on the previous one, which built-in expressions cannot handle efficiently. Replay is instead
vectorized with NumPy: each game in a batch is an array row, and all games advance one ply per step. A board is
64 squares from a8 to h1, each holding 0 or a piece bit flag, so finding the pieces that can reach a square takes
a single bitwise AND with a lookup table row.
"""

import re
import sys
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from plyworks.schemas import INT, STRING, schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A batch uses about 1 KB per ply, so batching by ply count bounds worker memory regardless of game length.
_PLIES_PER_BATCH = 2**16

_SAN = re.compile(r"([KQRBN]?)([a-h]?)([1-8]?)(x?)([a-h][1-8])(?:=([QRBN]))?")
_SQUARES = [file + rank for rank in "87654321" for file in "abcdefgh"]
_FILE = np.arange(64, dtype=np.int8) % 8
_ROW = np.arange(64, dtype=np.int8) // 8
_NO_SQUARE = 64

# Black piece bits are the white bits shifted left by _BLACK, so a colour is encoded as its shift: 0 or _BLACK.
_PIECE_BITS = {".": 0} | {
    letter: 1 << index for index, letter in enumerate("KQRBNPkqrbnp")
}
_BLACK, _ANY_PIECE = 6, 0b111111
_START_BOARD = np.array(
    [
        _PIECE_BITS[cell]
        for cell in "rnbqkbnr" + "p" * 8 + "." * 32 + "P" * 8 + "RNBQKBNR"
    ],
    np.uint16,
)

# A castling right is lost when a move starts or ends on one of its squares.
_CASTLING_SQUARES = {
    "K": ("e1", "h1"),
    "Q": ("e1", "a1"),
    "k": ("e8", "h8"),
    "q": ("e8", "a8"),
}
_CASTLING_RIGHTS_LOST = np.array(
    [
        sum(
            1 << i
            for i, squares in enumerate(_CASTLING_SQUARES.values())
            if s in squares
        )
        for s in _SQUARES
    ]
)
_QUIET, _CAPTURE, _CASTLE = range(3)


def _build_move_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the lookup tables for move generation.

    ``reach[kind, target, origin]`` is a bitmask of the pieces that can make that move on an empty board.
    ``between[target, origin]`` is a bitboard of the squares between the two.
    """
    dx = _FILE[:, None] - _FILE
    dy = _ROW[:, None] - _ROW
    distance = np.maximum(abs(dx), abs(dy))
    straight = (distance > 0) & (dx * dy == 0)
    diagonal = (distance > 0) & (abs(dx) == abs(dy))
    move_masks = {
        "K": distance == 1,
        "Q": straight | diagonal,
        "R": straight,
        "B": diagonal,
        "N": abs(dx * dy) == 2,
    }
    reach = np.zeros((3, 64, 64), np.uint16)
    for colour, forward, pawn_row in ((0, -1, 6), (_BLACK, 1, 1)):
        for piece, mask in move_masks.items():
            reach[:_CASTLE, mask] |= _PIECE_BITS[piece] << colour
        is_push = (dy == forward) | ((dy == 2 * forward) & (_ROW == pawn_row))
        reach[_QUIET, (dx == 0) & is_push] |= _PIECE_BITS["P"] << colour
        reach[_CAPTURE, (abs(dx) == 1) & (dy == forward)] |= _PIECE_BITS["P"] << colour
        reach[_CASTLE, (abs(dx) == 2) & (dy == 0)] |= _PIECE_BITS["K"] << colour
    between = np.zeros((64, 64, 64), bool)
    for target, origin in np.argwhere(straight | diagonal):
        stride = (target - origin) // distance[target, origin]
        between[target, origin, origin + stride : target : stride] = True
    return reach, _to_bitboard(between)


def _to_bitboard(mask: np.ndarray) -> np.ndarray:
    return np.packbits(mask, axis=-1).view(np.uint64)[..., 0]


_REACH, _BETWEEN = _build_move_tables()


def _parse_san(san: str, colour: int) -> tuple[int, ...]:
    """Parse SAN into ``(kind, piece, placed_piece, target, file_hint, row_hint)``. ``piece`` is 0 if malformed."""
    san = san.rstrip("+#")
    if san in ("O-O", "O-O-O"):
        target = _SQUARES.index(
            ("g" if san == "O-O" else "c") + ("8" if colour else "1")
        )
        return (
            _CASTLE,
            _PIECE_BITS["K"] << colour,
            _PIECE_BITS["K"] << colour,
            target,
            -1,
            -1,
        )
    if match := _SAN.fullmatch(san):
        letter, file, rank, capture, square, promotion = match.groups()
        if bool(promotion) == (not letter and square[1] in "18") and (
            letter or file or not capture
        ):
            piece, placed_piece = (
                _PIECE_BITS[name or "P"] << colour
                for name in (letter, promotion or letter)
            )
            hints = "abcdefgh".find(file or "?"), "87654321".find(rank or "?")
            return (
                _CAPTURE if capture else _QUIET,
                piece,
                placed_piece,
                _SQUARES.index(square),
                *hints,
            )
    return _QUIET, 0, 0, 0, -1, -1


def _find_pseudo_legal_moves(
    boards, kind, pieces, target
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(game, origin)`` indices of the given pieces that have an unblocked path to their game's target."""
    game, origin = np.divmod(
        np.flatnonzero((boards & _REACH[kind, target] & pieces) != 0), 64
    )
    path_clear = (_BETWEEN[target[game], origin] & _to_bitboard(boards != 0)[game]) == 0
    return game[path_clear], origin[path_clear]


def _is_attacked(boards, square, colour: int) -> np.ndarray:
    game, _ = _find_pseudo_legal_moves(
        boards, _CAPTURE, _ANY_PIECE << (_BLACK - colour), square
    )
    return np.bincount(game, minlength=len(boards)) > 0


def _find_legal_moves(
    boards, kind, piece, target, capture_square, colour: int
) -> tuple[np.ndarray, ...]:
    """Return ``(game, origin, next_boards)`` for pseudo-legal moves that do not leave the mover's king in check."""
    game, origin = _find_pseudo_legal_moves(
        boards, kind, piece.astype(np.uint16)[:, None], target
    )
    next_boards = boards[game]
    rows = np.arange(len(game))
    next_boards[rows, origin] = next_boards[rows, capture_square[game]] = 0
    next_boards[rows, target[game]] = piece[game]
    is_legal = ~_is_attacked(
        next_boards, (next_boards == _PIECE_BITS["K"] << colour).argmax(axis=1), colour
    )
    return game[is_legal], origin[is_legal], next_boards[is_legal]


def _can_castle(boards, rights, target, colour: int) -> np.ndarray:
    """Check for castling rights, a clear path to the rook, and that the king is not in or passing through check."""
    king = target - target % 8 + 4
    is_kingside = target % 8 == 6
    rook = np.where(is_kingside, king + 3, king - 4)
    allowed = ((rights & _CASTLING_RIGHTS_LOST[rook]) != 0) & (
        (_BETWEEN[king, rook] & _to_bitboard(boards != 0)) == 0
    )
    return (
        allowed
        & ~_is_attacked(boards, king, colour)
        & ~_is_attacked(boards, (king + target) // 2, colour)
    )


def _apply_ply(boards, rights, ep_square, moves, colour: int) -> tuple[np.ndarray, ...]:
    """Apply one ply. Return indices, origins and new state for games whose SAN matches exactly one legal move."""
    kind, piece, placed_piece, target, file_hint, row_hint = moves.T
    pawn = _PIECE_BITS["P"] << colour
    opponent = _BLACK - colour
    is_en_passant = (kind == _CAPTURE) & (piece == pawn) & (target == ep_square)
    capture_square = np.where(is_en_passant, target + (-8 if colour else 8), target)
    captured_piece = boards[np.arange(len(boards)), capture_square]
    is_valid = np.where(
        kind == _CAPTURE,
        (captured_piece & (_ANY_PIECE << opponent)) != 0,
        captured_piece == 0,
    )
    if (castling := np.flatnonzero(kind == _CASTLE)).size:
        is_valid[castling] = _can_castle(
            boards[castling], rights[castling], target[castling], colour
        )

    game, origin, next_boards = _find_legal_moves(
        boards, kind, piece * is_valid, target, capture_square, colour
    )
    file_matches = (file_hint[game] < 0) | (file_hint[game] == _FILE[origin])
    is_match = file_matches & ((row_hint[game] < 0) | (row_hint[game] == _ROW[origin]))
    is_match &= np.bincount(game[is_match], minlength=len(boards))[game] == 1
    game = game[is_match]
    origin = origin[is_match]
    next_boards = next_boards[is_match]

    target = target[game]
    next_boards[np.arange(len(game)), target] = placed_piece[game]
    if (castled := np.flatnonzero(kind[game] == _CASTLE)).size:
        king_origin = origin[castled]
        king_target = target[castled]
        next_boards[
            castled,
            np.where(king_target > king_origin, king_origin + 3, king_origin - 4),
        ] = 0
        next_boards[castled, (king_origin + king_target) // 2] = (
            _PIECE_BITS["R"] << colour
        )
    ep_square = np.full(len(game), _NO_SQUARE)
    if (
        double_pushes := np.flatnonzero(
            (piece[game] == pawn) & (abs(target - origin) == 16)
        )
    ).size:
        ep_target = (origin[double_pushes] + target[double_pushes]) // 2
        attackers = np.full(len(double_pushes), _PIECE_BITS["P"] << opponent)
        capturable = _find_legal_moves(
            next_boards[double_pushes],
            _CAPTURE,
            attackers,
            ep_target,
            target[double_pushes],
            opponent,
        )[0]
        ep_square[double_pushes[capturable]] = ep_target[capturable]
    return (
        game,
        origin,
        next_boards,
        rights[game] & ~(_CASTLING_RIGHTS_LOST[origin] | _CASTLING_RIGHTS_LOST[target]),
        ep_square,
    )


def _encode_fen_placements(boards: np.ndarray) -> pa.Array:
    """Encode each board as a FEN piece placement, writing the length of each empty run at its last square."""
    letters = np.zeros(max(_PIECE_BITS.values()) + 1, np.uint8)
    letters[list(_PIECE_BITS.values())] = [
        0 if letter == "." else ord(letter) for letter in _PIECE_BITS
    ]
    cells = np.zeros((9, len(boards) * 8), np.uint8)
    cells[:8] = letters[boards].reshape(-1, 8).T
    cells[8] = ord("/")
    is_empty = cells == 0
    run_length = np.zeros(cells.shape[1], np.uint8)
    for file in range(8):
        run_length = (run_length + 1) * is_empty[file]
        cells[file] += (is_empty[file] & ~is_empty[file + 1]) * (run_length + ord("0"))
    text = cells.T.reshape(-1, 72)[:, :-1]
    offsets = np.append(0, np.count_nonzero(text, axis=1).cumsum()).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boards), pa.py_buffer(offsets), pa.py_buffer(text[text != 0])
    )


class _PlyBatch(NamedTuple):
    """Flattened moves for a batch of games, with the board state before each move."""

    offsets: np.ndarray
    ply: np.ndarray
    moves: np.ndarray
    origins: np.ndarray
    boards: np.ndarray
    rights: np.ndarray
    passant: np.ndarray


def _play(lines: pa.Array) -> _PlyBatch:
    """Replay each game up to its first illegal move. Unplayed moves have ``_NO_SQUARE`` as their origin."""
    lengths = pc.list_value_length(lines).fill_null(0).to_numpy().astype(np.int64)
    starts = lengths.cumsum() - lengths
    total_plies = lengths.sum()
    ply = np.arange(total_plies) - np.repeat(starts, lengths)
    encoded_sans = lines.flatten().fill_null("").dictionary_encode()
    parsed_sans = [
        _parse_san(*pair)
        for pair in product(encoded_sans.dictionary.to_pylist(), (0, _BLACK))
    ]
    moves = np.array(parsed_sans, np.int32).reshape(-1, 6)[
        encoded_sans.indices.to_numpy() * 2 + ply % 2
    ]

    boards = np.zeros((total_plies, 64), np.uint16)
    origins = np.full(total_plies, _NO_SQUARE)
    rights, ep_square = np.zeros((2, total_plies), int)
    active, step = np.flatnonzero(lengths), 0
    state = (
        np.tile(_START_BOARD, (len(active), 1)),
        np.full(len(active), 0b1111),
        np.full(len(active), _NO_SQUARE),
    )
    while active.size:
        rows = starts[active] + step
        boards[rows], rights[rows], ep_square[rows] = state
        moved, origin, *state = _apply_ply(*state, moves[rows], step % 2 * _BLACK)
        origins[rows[moved]] = origin
        step += 1
        has_next_ply = lengths[active[moved]] > step
        active, state = active[moved][has_next_ply], [
            part[has_next_ply] for part in state
        ]
    return _PlyBatch(
        np.append(starts, total_plies), ply, moves, origins, boards, rights, ep_square
    )


def _build_replay_steps(plies: _PlyBatch) -> pa.Array:
    """Build a list of ``(uci, fen_before)`` structs for each game."""
    kind, piece, placed_piece, target = plies.moves.T[:4]
    ply = plies.ply
    row = np.arange(len(plies.ply))
    played = plies.origins != _NO_SQUARE
    resets_clock = (kind == _CAPTURE) | (
        (piece & (_PIECE_BITS["P"] | _PIECE_BITS["p"])) != 0
    )
    halfmove_clock = row - np.maximum.accumulate(
        np.where((ply == 0) | np.roll(resets_clock, 1), row, 0)
    )
    squares = pa.array([*_SQUARES, "-"])
    rights = [
        "".join(r for i, r in enumerate(_CASTLING_SQUARES) if mask >> i & 1) or "-"
        for mask in range(16)
    ]
    counters = (
        pa.array(counter).cast(pa.string())
        for counter in (halfmove_clock, ply // 2 + 1)
    )
    turn = pc.take(["w", "b"], ply % 2)
    castling = pc.take(rights, plies.rights)
    fen = [
        _encode_fen_placements(plies.boards),
        turn,
        castling,
        squares.take(plies.passant),
        *counters,
        " ",
    ]
    promotion_index = pc.index_in(
        placed_piece * (placed_piece != piece),
        pa.array(_PIECE_BITS.values(), pa.int32()),
    )
    promotion = pc.take(
        [letter.lower().strip(".") for letter in _PIECE_BITS], promotion_index
    )
    uci = pc.binary_join_element_wise(
        squares.take(plies.origins), squares.take(target), promotion, ""
    )
    fields = pc.if_else(played, uci, ""), pc.if_else(
        played, pc.binary_join_element_wise(*fen), None
    )
    steps = pa.StructArray.from_arrays(fields, ["uci", "fen_before"])
    return pa.ListArray.from_arrays(pa.array(plies.offsets, pa.int32()), steps)


def _count_played_plies(plies: _PlyBatch) -> pa.Array:
    """Count the successfully replayed plies in each game."""
    cumulative_counts = np.append(0, (plies.origins != _NO_SQUARE).cumsum())
    return pa.array(np.diff(cumulative_counts[plies.offsets]), pa.int32())


def _batch_games(lines: pa.Array) -> Iterator[pa.Array]:
    """Yield games in order, in batches of up to ``_PLIES_PER_BATCH`` plies. A longer game gets its own batch."""
    offsets = np.append(0, pc.list_value_length(lines).fill_null(0).to_numpy().cumsum())
    start = 0
    while start < len(lines):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + _PLIES_PER_BATCH, "right")) - 1,
        )
        yield lines[start:stop]
        start = stop


def _apply_replay_udf(
    sans: Column | str, build_result: Callable[[_PlyBatch], pa.Array], kind: DataType
) -> Column:
    def replay(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (build_result(_play(lines)) for lines in _batch_games(batch))

    return F.arrow_udf(replay, kind)(sans)


def replay_moves(sans: Column | str) -> Column:
    """Replay SAN moves from the standard starting position and return an array of ``struct(uci, fen_before)``.

    From the first illegal or ambiguous move onward, ``uci`` is ``''`` and ``fen_before`` is null.
    The FEN includes an en passant square only if that capture is legal. Castling is encoded as the king's move.
    """
    return _apply_replay_udf(
        sans, _build_replay_steps, ArrayType(schema(uci=STRING, fen_before=STRING))
    )


def count_playable_plies(sans: Column | str) -> Column:
    """Count the plies from the standard starting position that precede the first illegal or ambiguous move."""
    return _apply_replay_udf(sans, _count_played_plies, INT)
