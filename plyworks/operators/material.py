"""Derive material columns for DataFrames of chess positions."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import fen
from plyworks.operators.games import position


@cache
def _side_material_columns() -> dict[str, Column]:
    placement = F.col("board")
    return {
        "white_pieces": fen.side_pieces(placement, white=True),
        "black_pieces": fen.side_pieces(placement, white=False),
        "balance": fen.material_balance(placement),
    }


@cache
def _material_comparison_columns() -> dict[str, Column]:
    white_pieces, black_pieces, balance = map(F.col, _side_material_columns())
    return {
        "stronger_is_white": fen.stronger_is_white(balance),
        "material_signature": fen.material_signature(
            white_pieces, black_pieces, balance
        ),
    }


@cache
def board() -> Column:
    """Extract the piece placement from ``fen_before``, aliased as ``board``."""
    return fen.piece_placement(F.col("fen_before")).alias("board")


@cache
def in_endgame() -> Column:
    """Return a predicate matching plies played in an endgame."""
    return fen.is_endgame(F.col("fen_before"))


def with_material(df: DataFrame) -> DataFrame:
    """Replace ``board`` with ``white_pieces``, ``black_pieces``, ``stronger_is_white`` and ``material_signature``."""
    return (
        df.withColumns(_side_material_columns())
        .withColumns(_material_comparison_columns())
        .drop("board", "balance")
    )


def position_material(plies: DataFrame) -> DataFrame:
    """Return each distinct position with its row count (``ply_rows``) and material columns."""
    positions = (
        plies.filter("fen_before IS NOT NULL")
        .groupBy(position())
        .agg(F.expr("count(*) AS ply_rows"))
    )
    boards = positions.withColumn("board", fen.piece_placement(F.col("normalized_fen")))
    piece_counts = boards.withColumn("piece_count", fen.piece_count(F.col("board")))
    return with_material(
        piece_counts.withColumn(
            "is_endgame", F.col("piece_count").between(1, fen.ENDGAME_PIECES)
        )
    )
