"""Opening book analysis: the opening move sequences of consistent games and the positions they reach."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.fen import BOOK_PLIES
from plyworks.functions.quality import clamp_eval
from plyworks.functions.results import count_results, result_rates
from plyworks.functions.tags import PLACEHOLDERS
from plyworks.operators.games import (
    IS_REPLAYED,
    explode_moves,
    keep_first_visits,
    collect_move_lists,
    position,
    join_game_columns,
)
from plyworks.operators.skew import salted_join
from plyworks.schemas import GAME_KEY

# Tree levels backpropagated per shuffle. This limits each group to three levels of one node's descendants.
_LEVELS_PER_SHUFFLE = 3


def _collect_opening_moves(
    plies: DataFrame, max_ply: int, *fields: Column | str
) -> DataFrame:
    """Collect each game's consecutive ``moves`` and their ``sans``, from ply 1 to ``max_ply`` or the first gap."""
    move_lists = collect_move_lists(
        plies, "san", *fields, where=f"ply BETWEEN 1 AND {max_ply}"
    )
    consecutive_moves_expr = (
        "filter(moves, (move, index) -> move.ply = index + 1) AS moves"
    )
    return move_lists.selectExpr(*GAME_KEY, consecutive_moves_expr, "moves.san AS sans")


def _line_expr(depth: str) -> str:
    """Build a SQL expression that joins a game's first ``depth`` plies into a space-separated string."""
    return f"array_join(slice(sans, 1, {depth}), ' ')"


def _node_key_columns() -> list[Column]:
    """Return the key columns of a tree node: ``depth`` and ``line``."""
    return [F.expr("ply AS depth"), F.expr(f"{_line_expr('ply')} AS line")]


def _ancestor_length(depth: str) -> Column:
    """Build an aggregate for the length of the ancestor's line at ``depth``. Integers aggregate faster than strings."""
    return F.expr(f"min(length({_line_expr(depth)}))")


def opening_tree(
    games: DataFrame, plies: DataFrame, book_plies: int = BOOK_PLIES, min_games: int = 2
) -> DataFrame:
    """Build the tree of lines played in at least ``min_games`` games, with result rates. Does not require replay."""
    parent_line = F.expr("left(line, parent_length) AS parent_line")
    return (
        explode_moves(
            join_game_columns(
                _collect_opening_moves(plies, book_plies), games, "result"
            )
        )
        .groupBy(_node_key_columns())
        .agg(
            _ancestor_length("ply - 1").alias("parent_length"),
            *count_results("game_count"),
        )
        .filter(f"game_count >= {min_games}")
        .select("depth", "line", parent_line, "game_count", *result_rates("game_count"))
    )


def opening_minimax(
    plies: DataFrame, book_plies: int = BOOK_PLIES, min_games: int = 2
) -> DataFrame:
    """Compute each evaluated line's mean evaluation and its minimax ``value_cp`` over the known replies.

    Values propagate up from the leaves. Each shuffle co-locates a few levels of every subtree, within which each
    node takes the best value among its children: the maximum if White moves next, otherwise the minimum.
    """
    nodes = (
        explode_moves(_collect_opening_moves(plies, book_plies, "eval_cp"))
        .filter("eval_cp IS NOT NULL")
        .groupBy(_node_key_columns())
        .agg(
            F.expr("count(*) AS game_count"),
            F.avg(clamp_eval(F.col("eval_cp"))).alias("own_cp"),
            _ancestor_length("ply - 1").alias("parent_length"),
            _ancestor_length(f"ply - 1 - (ply - 1) % {_LEVELS_PER_SHUFFLE}").alias(
                "root_length"
            ),
        )
        .filter(f"game_count >= {min_games}")
        .selectExpr("*", "own_cp AS value_cp", "string(NULL) AS best_san")
    )
    for root_depth in reversed(range(0, book_plies, _LEVELS_PER_SHUFFLE)):
        subtree_expr = f"if(depth BETWEEN {root_depth + 1} AND {root_depth + _LEVELS_PER_SHUFFLE}, left(line, root_length), line)"
        nodes = nodes.withColumn("subtree", F.expr(subtree_expr)).repartition("subtree")
        for depth in reversed(
            range(max(root_depth, 1), root_depth + _LEVELS_PER_SHUFFLE)
        ):
            nodes = _backpropagate_values(nodes, depth)
    return nodes.drop("parent_length", "root_length", "subtree")


def _backpropagate_values(nodes: DataFrame, depth: int) -> DataFrame:
    """Update each node at ``depth`` with the value and move of its best child."""
    is_child = f"depth = {depth + 1}"
    sort_key = "value_cp" if depth % 2 else "-value_cp"
    candidate_expr = f"if({is_child}, struct({sort_key} AS rank, substr(line, parent_length + 2) AS san, value_cp), NULL)"
    parent_window = (
        f"PARTITION BY subtree, if({is_child}, left(line, parent_length), line)"
    )
    return nodes.selectExpr(
        "*",
        f"if(depth = {depth}, min({candidate_expr}) OVER ({parent_window}), NULL) AS best",
    ).selectExpr(
        "* EXCEPT (value_cp, best_san, best)",
        "coalesce(best.value_cp, value_cp) AS value_cp",
        "coalesce(best.san, best_san) AS best_san",
    )


def transpositions(plies: DataFrame, book_plies: int = BOOK_PLIES) -> DataFrame:
    """Find book positions reached by more than one move order, with the most common order for each."""
    moves_with_position = F.expr(
        "filter(moves, move -> move.ply > 1 AND move.normalized_fen IS NOT NULL)"
    )
    move_lists = _collect_opening_moves(plies, book_plies + 1, position()).withColumn(
        "moves", moves_with_position
    )
    move_order_counts = (
        explode_moves(keep_first_visits(move_lists))
        .groupBy("normalized_fen", F.expr(f"{_line_expr('ply - 1')} AS route"))
        .count()
    )
    positions = move_order_counts.groupBy("normalized_fen").agg(
        F.expr("count(*) AS routes"),
        F.expr("sum(count) AS game_count"),
        F.expr("min(struct(-count, route)).route AS main_route"),
        F.expr("max(count) AS main_route_games"),
    )
    return positions.filter("routes >= 2")


def eco_backfill(
    games: DataFrame, plies: DataFrame, book_plies: int = BOOK_PLIES
) -> DataFrame:
    """Infer an ECO code for each game that is missing one.

    Each book position maps to the most common code among the labelled games that reach it. A game takes the code
    of its deepest matching position. The code is null if nothing matches, for example before the game is replayed.
    """
    move_lists = collect_move_lists(
        plies, position(), where=f"{IS_REPLAYED} AND ply BETWEEN 2 AND {book_plies + 1}"
    )
    move_lists = join_game_columns(move_lists, games, "eco")
    is_unlabelled = F.col("eco").isin(PLACEHOLDERS)
    eco_by_position = (
        explode_moves(keep_first_visits(move_lists.filter(~is_unlabelled)))
        .groupBy("normalized_fen", "eco")
        .agg(F.expr("count(*) AS votes"))
        .groupBy("normalized_fen")
        .agg(
            F.expr("min(struct(-votes, eco)).eco AS eco"), F.expr("max(votes) AS votes")
        )
    )
    unlabelled_positions = move_lists.filter(is_unlabelled).selectExpr(
        *GAME_KEY, "inline_outer(moves)"
    )
    return (
        salted_join(
            unlabelled_positions,
            eco_by_position,
            ["normalized_fen"],
            spread_by=GAME_KEY,
            how="left",
        )
        .groupBy(*GAME_KEY)
        .agg(
            F.expr(
                "max(struct(ply, eco, votes)) FILTER (WHERE votes IS NOT NULL) AS deepest"
            )
        )
        .selectExpr(
            "corpus_id",
            "game_id",
            "deepest.eco",
            "deepest.ply AS matched_ply",
            "deepest.votes",
        )
    )
