"""Test the five metrics on small inputs with hand-computed expected values."""

from plyworks.functions.fen import START_POSITION
from plyworks.operators import metrics
from plyworks.runtime.session import create_local_df
from plyworks.schemas import CORPORA, GAMES, PLIES
from tests.compare import assert_same_rows
from tests.odd_tables import game_row, make_ply_row

WHITE_ROOK_UP = "6k1/8/8/8/8/8/R7/6K1 w - -"
BLACK_ROOK_UP = "6k1/r7/8/8/8/8/8/6K1 w - -"


def make_games_df(spark, **results):
    return create_local_df(
        spark,
        [game_row(game_id, result=result) for game_id, result in results.items()],
        GAMES,
    )


def make_plies_df(spark, **positions_by_game):
    rows = [
        make_ply_row(game_id, ply, fen_before=f"{position} 0 {ply}")
        for game_id, positions in positions_by_game.items()
        for ply, position in enumerate(positions, 1)
    ]
    return create_local_df(spark, rows, PLIES)


def test_opening_stats_count_unfinished_games_in_total_only(spark):
    games = make_games_df(spark, a="1-0", b="1-0", c="1/2-1/2", d="*")
    games = games.union(create_local_df(spark, [game_row("uncoded", eco="")], GAMES))
    assert_same_rows(
        metrics.opening_stats(games), [("club", "C20", "Open game", 4, 0.5, 0.0, 0.25)]
    )


def test_endgame_stats_count_once_per_game_from_stronger_side(spark):
    games = make_games_df(spark, a="1-0", b="0-1", c="1-0", d="*")
    plies = make_plies_df(
        spark,
        a=[START_POSITION, *[WHITE_ROOK_UP] * 3],
        b=[BLACK_ROOK_UP],
        c=[BLACK_ROOK_UP],
        d=[WHITE_ROOK_UP],
    )
    assert_same_rows(
        metrics.endgame_stats(games, plies), [("club", "KRvK", 4, 0.5, 0.25, 0.25)]
    )


def test_position_stats_apply_book_plies_and_min_reach(spark):
    games = make_games_df(spark, a="1-0", b="0-1")
    plies = make_plies_df(
        spark,
        a=[START_POSITION, WHITE_ROOK_UP, WHITE_ROOK_UP],
        b=[START_POSITION],
        orphan=[START_POSITION],
    )
    assert_same_rows(
        metrics.position_stats(games, plies, min_reach=2),
        [("club", START_POSITION, 2, 0.5, 0.5, 0.0)],
    )
    assert_same_rows(
        metrics.position_stats(games, plies, book_plies=1),
        [("club", WHITE_ROOK_UP, 1, 1.0, 0.0, 0.0)],
    )


def test_tricky_positions_average_cp_loss_and_non_null_think_times(spark):
    def make_annotated_plies(game_id, *annotations):
        return [
            make_ply_row(game_id, n, fen_before=f"p{n}", eval_cp=cp, clock_ms=ms)
            for n, (cp, ms) in enumerate(annotations, 1)
        ]

    rows = make_annotated_plies(
        "a", (20, 60_000), (30, 60_000), (-370, 52_000)
    ) + make_annotated_plies("b", (20, 60_000), (None, 59_000), (-80, None))
    plies = create_local_df(spark, rows, PLIES)
    assert_same_rows(
        metrics.tricky_positions(plies),
        [("club", "p2", 1, 10.0, 0.0, 0.0), ("club", "p3", 2, 250.0, 0.5, 4000.0)],
    )
    assert_same_rows(
        metrics.tricky_positions(plies, min_support=2, blunder_cp=100),
        [("club", "p3", 2, 250.0, 1.0, 4000.0)],
    )


def test_summary_sorts_distributions_and_includes_empty_corpora(spark):
    games = [
        game_row("a", ply_count=2),
        game_row("b", ply_count=1, result="1/2-1/2", year_month="2023-01"),
        game_row("c"),
    ]
    plies = [
        make_ply_row("a", 1, san="f3"),
        make_ply_row("a", 2, san="Qh4#"),
        make_ply_row("b", 1, san="d4"),
    ]
    corpora = create_local_df(spark, [{"corpus_id": "new"}], CORPORA)
    summary = metrics.corpus_summary(
        create_local_df(spark, games, GAMES),
        create_local_df(spark, plies, PLIES),
        corpora,
    )
    distributions = (
        [("1600-1999", 3)],
        [("resign", 2), ("mate", 1)],
        [("d4", 1), ("f3", 1)],
    )
    assert_same_rows(
        summary,
        [
            ("club", 3, "2023-01", "2024-06", 1 / 3, 1.0, *distributions),
            ("new", 0, "", "", 0.0, 0.0, [], [], []),
        ],
    )


def test_summary_can_exclude_unknown_months_from_date_range(spark):
    games = create_local_df(
        spark, [game_row("a"), game_row("b", year_month="unknown")], GAMES
    )
    for ignore_unknown, last_month in (False, "unknown"), (True, "2024-06"):
        summary = metrics.corpus_summary(
            games, make_plies_df(spark), ignore_unknown_months=ignore_unknown
        )
        assert_same_rows(
            summary.select("date_from", "date_to"), [("2024-06", last_month)]
        )
