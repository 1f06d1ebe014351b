"""Test iterative graph queries against reference algorithms and on graphs that need many iterations."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from plyworks.functions.fen import START_POSITION
from plyworks.functions.results import BLACK_WIN, DRAW, WHITE_WIN
from plyworks.operators.components import connected_components
from plyworks.queries import play, positions
from plyworks.queries.statements import load_statement, prepend_ctes
from tests.compare import assert_same_rows, normalize_rows, run_sql
from tests.odd_tables import game_row, make_ply_row, write_tables


@pytest.fixture(params=["odd", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_position_depths_match_breadth_first_search(spark, folder):
    adjacency = defaultdict(list)
    for source, target, _ in normalize_rows(
        run_sql(folder, load_statement("position_edges"))
    ):
        adjacency[source].append(target)
    depths, frontier, depth = {}, {START_POSITION}, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target
            for source in frontier
            for target in adjacency[source]
            if target not in depths
        }, depth + 1
    min_plies = dict(
        normalize_rows(
            run_sql(
                folder,
                prepend_ctes(
                    "SELECT normalized_fen, min(ply) FROM sound_plies GROUP BY 1"
                ),
            )
        )
    )
    assert_same_rows(
        positions.position_depths(spark, folder),
        [(fen, depths[fen], min_plies[fen]) for fen in depths],
    )


def test_outcome_probabilities_match_markov_chain_iteration(spark, folder):
    state_sql = f"""SELECT result, list((white_pieces, black_pieces) ORDER BY ply)
                    FROM game_plies JOIN position_material USING (normalized_fen)
                    WHERE is_endgame AND result IN {WHITE_WIN, DRAW, BLACK_WIN} GROUP BY corpus_id, game_id, result"""
    transitions = defaultdict(Counter)
    for result, states in normalize_rows(run_sql(folder, prepend_ctes(state_sql))):
        for state, target in pairwise(
            [*(state for state, _ in groupby(states)), result]
        ):
            transitions[state][target] += 1
    outcome_probs = [
        defaultdict(float, {result: 1.0}) for result in (WHITE_WIN, DRAW, BLACK_WIN)
    ]
    for probs in outcome_probs * 1000:
        probs |= {
            state: sum(probs[dst] * n for dst, n in counts.items()) / counts.total()
            for state, counts in transitions.items()
        }
    expected = [
        (*state, counts.total(), *(probs[state] for probs in outcome_probs))
        for state, counts in transitions.items()
    ]
    assert_same_rows(play.endgame_outcome_chain(spark, folder), expected)


def test_long_main_line_stops_at_cycle(spark, tmp_path):
    line = [START_POSITION, *(f"p{i}" for i in range(1, 70))]
    plies = [
        make_ply_row(game_id, ply, fen_before=fen)
        for game_id in "ab"
        for ply, fen in enumerate([*line, "p40"], 1)
    ]
    result = positions.main_lines(
        spark, write_tables(tmp_path, games=map(game_row, "ab"), plies=plies)
    )
    assert_same_rows(
        result, [("1600-1999", step, fen, "e4", 2) for step, fen in enumerate(line, 1)]
    )


def test_connected_components_on_path_star_and_pair(spark):
    pairs = [
        *pairwise(range(150)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-1, -2),
    ]
    edges = spark.createDataFrame(
        pairs + [(b, a) for a, b in pairs], "node int, neighbour int"
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg({"node": "min", "*": "count"})
    )
    assert_same_rows(
        components.select("min(node)", "count(1)"), [(0, 150), (1000, 300), (-2, 2)]
    )
