"""Algorithms on the position graph, whose nodes are positions and whose edges are the moves of valid games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.fen import START_POSITION
from plyworks.operators.games import (
    IS_REPLAYED,
    explode_moves,
    collect_move_lists,
    position,
)
from plyworks.operators.positions import get_replayed_moves
from plyworks.operators.skew import SkewedKeys
from plyworks.runtime.session import create_local_df, repartition_if_small
from plyworks.runtime.workspace import IterationState, materialize, persisted
from plyworks.schemas import STRING, schema

_IS_START = f"normalized_fen = '{START_POSITION}'"
_DEPTH_ALONG_RUN = "ply + min(depth - ply) OVER (PARTITION BY game, run ORDER BY ply)"
_BAND_NODE = ["normalized_fen", "rating_band"]
_NEXT_POSITION = ("normalized_fen", 1)
_STEPS_PER_CHECKPOINT = 5


def _create_start_position_df(spark: SparkSession) -> DataFrame:
    return create_local_df(
        spark, [{"normalized_fen": START_POSITION}], schema(normalized_fen=STRING)
    )


def position_depths(plies: DataFrame) -> DataFrame:
    """Compute each position's shortest-path distance from the start, in plies. Paths may span multiple games.

    A breadth-first search would take one iteration per ply of the longest game. However, a path can only get
    shorter at a *junction*, a position with more than one predecessor. So only junction depths are computed
    iteratively, and every other depth is derived from the position's offset from the preceding junction.
    """
    visits = materialize(_build_position_visits(plies))
    nodes = materialize(
        visits.groupBy("normalized_fen").agg(
            F.expr("min(ply) AS ply"),
            F.expr("min_by(game, ply) AS game"),
            F.expr("min_by(run, ply) AS run"),
            F.expr(f"min(arrival) != max(arrival) OR {_IS_START} AS is_junction"),
        )
    )
    junctions = nodes.filter("is_junction").select("normalized_fen")
    skewed_positions = SkewedKeys.find(visits, ["normalized_fen"])
    junction_visits = materialize(
        skewed_positions.look_up(
            visits.drop("arrival"), materialize(junctions), "left_semi"
        )
    )
    junction_depths = skewed_positions.look_up(
        junction_visits, _compute_junction_depths(junction_visits, skewed_positions)
    ).drop("normalized_fen")
    return (
        nodes.unionByName(junction_depths, allowMissingColumns=True)
        .selectExpr(
            "normalized_fen", f"int({_DEPTH_ALONG_RUN}) AS depth", "ply AS first_ply"
        )
        .dropna()
    )


def _build_position_visits(plies: DataFrame) -> DataFrame:
    """Return one row per replayed ply, with the hash of the previous position as ``arrival``.

    ``game`` and ``run`` identify the sequence of consecutive plies that the row belongs to.
    """
    move_lists = collect_move_lists(plies, position(), where=IS_REPLAYED).selectExpr(
        "moves",
        "monotonically_increasing_id() AS game",
        "transform(moves, (move, index) -> move.ply - bigint(index)) AS run",
    )
    return explode_moves(move_lists, "run", previous=("normalized_fen", -1)).selectExpr(
        "game", "run", "ply", "normalized_fen", "xxhash64(previous) AS arrival"
    )


def _compute_junction_depths(
    junction_visits: DataFrame, skewed_positions: SkewedKeys
) -> DataFrame:
    """Compute junction depths by relaxing whole runs until convergence.

    The iteration count depends on how often a shortest path switches runs, not on its length in plies.
    """
    depths = _create_start_position_df(junction_visits.sparkSession).selectExpr(
        "*", "0L AS depth"
    )
    improved = True
    state = IterationState()
    while improved:
        candidates = skewed_positions.look_up(
            junction_visits, depths, "left"
        ).withColumn("offered", F.expr(_DEPTH_ALONG_RUN))
        depths = state.advance(
            candidates.filter("offered IS NOT NULL")
            .groupBy("normalized_fen")
            .agg(
                F.expr("min(offered) AS depth"),
                F.expr("min(offered) IS DISTINCT FROM min(depth) AS improved"),
            )
        )
        improved = not depths.filter("improved").isEmpty()
    return depths.drop("improved")


def main_lines(games: DataFrame, plies: DataFrame, min_games: int = 2) -> DataFrame:
    """Build each rating band's main line by repeatedly following its most played move from the start position.

    The line ends when that move appears in fewer than ``min_games`` games or when a position would repeat.
    """
    move_counts = (
        get_replayed_moves(games, plies, "rating_band", next=_NEXT_POSITION)
        .groupBy(*_BAND_NODE, "san", "next")
        .agg(F.expr("count(*) AS plays"), F.expr("count_if(first_play) AS games"))
        .groupBy(*_BAND_NODE, "san")
        .agg(
            F.expr("sum(games) AS game_count"),
            F.expr(
                "(min(struct(-plays, next)) FILTER (WHERE next IS NOT NULL)).next AS next"
            ),
        )
    )
    top_moves = materialize(
        move_counts.filter(f"game_count >= {min_games}")
        .groupBy(*_BAND_NODE)
        .agg(
            F.expr(
                "min(struct(-game_count AS rank, san, game_count, next)) AS favourite"
            )
        )
        .select(*_BAND_NODE, "favourite.*")
    )
    return (
        _traverse_from_start(top_moves)
        .join(top_moves, _BAND_NODE)
        .select("rating_band", "step", "normalized_fen", "san", "game_count")
    )


def _traverse_from_start(edges: DataFrame) -> DataFrame:
    """Follow ``next`` from the start and return the ``step`` at which each position is first reached, per band.

    Uses pointer doubling: each iteration doubles both the pointer distance and the length of the known line.
    Nodes that are not on the line and have no successor at that distance cannot affect the result and are pruned.
    """
    nodes = edges.selectExpr(
        *_BAND_NODE, f"if({_IS_START}, 1, NULL) AS step", "next AS ahead"
    )
    stride = 1
    has_active_lines = True
    state = IterationState()
    while has_active_lines:
        reached = nodes.filter("step IS NOT NULL AND ahead IS NOT NULL").selectExpr(
            "ahead AS normalized_fen",
            "rating_band",
            f"step + {stride} AS step",
            "string(NULL) AS ahead",
        )
        successors = nodes.selectExpr(
            "normalized_fen AS ahead", "rating_band", "ahead AS further"
        )
        merged = (
            nodes.join(successors, ["ahead", "rating_band"], "left")
            .selectExpr(*_BAND_NODE, "step", "further AS ahead")
            .filter("step IS NOT NULL OR ahead IS NOT NULL")
            .union(reached)
            .groupBy(*_BAND_NODE)
            .agg(F.expr("min(step) AS step"), F.expr("max(ahead) AS ahead"))
        )
        nodes, stride = state.advance(merged), 2 * stride
        has_active_lines = not nodes.filter(f"step = {stride}").isEmpty()
    return nodes.filter("step IS NOT NULL").drop("ahead")


def position_importance(
    plies: DataFrame, steps: int = 20, damping: float = 0.9
) -> DataFrame:
    """Compute the probability that a random walk with restart is at each position after ``steps`` steps.

    The walk begins at the start position and picks moves in proportion to how often they were played. It restarts
    with probability ``1 - damping`` at every step, and always from a position with no outgoing edge.
    Edges are pre-aggregated to one row per distinct move, however frequent the position is. They are
    partitioned once, so each step shuffles only the positions that the walk has reached.
    """
    moves = explode_moves(
        collect_move_lists(plies, position(), where=IS_REPLAYED), next=_NEXT_POSITION
    )
    edge_counts = (
        moves.filter("next IS NOT NULL").groupBy("normalized_fen", "next").count()
    )
    edges = repartition_if_small(
        materialize(edge_counts), ["normalized_fen"]
    ).selectExpr(
        "normalized_fen",
        "next",
        "count / sum(count) OVER (PARTITION BY normalized_fen) AS chance",
    )
    probabilities = _create_start_position_df(plies.sparkSession).selectExpr(
        "*", "1D AS importance"
    )
    state = IterationState()
    transition_flow = f"next, importance * {damping}D * chance"
    restart_flow = f"'{START_POSITION}', importance * nvl((1 - {damping}D) * chance, 1)"
    with persisted(edges):
        for step in range(1, steps + 1):
            flows = probabilities.join(edges, "normalized_fen", "left").selectExpr(
                f"stack(2, {transition_flow}, {restart_flow}) AS (normalized_fen, flow)"
            )
            probabilities = (
                flows.filter("flow > 0")
                .groupBy("normalized_fen")
                .agg(F.expr("sum(flow) AS importance"))
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                probabilities = state.advance(probabilities)
    return probabilities
