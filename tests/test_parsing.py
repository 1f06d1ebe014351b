"""Property-based test that parsing recovers a game's main line regardless of PGN formatting."""

from hypothesis import given, settings
from hypothesis import strategies as st

from plyworks.functions.annotations import MATE_SCORE
from plyworks.operators.parsing import explode_plies, parse_games
from tests.compare import assert_same_rows
from tests.odd_tables import make_game_text

SANS = st.sampled_from(["e4", "Nbd7", "exd8=Q+", "O-O-O", "Qh7#", "R1xa3"])
COMMENT_TEXTS = st.text(st.sampled_from("ab4 (){[]%.é"), max_size=12)
VARIATIONS = st.recursive(
    SANS | COMMENT_TEXTS.map("{{{}}}".format),
    lambda children: st.lists(children, max_size=3).map(
        lambda tokens: f"({' '.join(tokens)})"
    ),
).map("({})".format)

EVALUATIONS = st.one_of(
    st.just(("", None)),
    st.integers(-9999, 9999).map(lambda cp: (f"[%eval {cp / 100}]", cp)),
    st.integers(1, 99).map(lambda moves: (f"[%eval #-{moves}]", moves - MATE_SCORE)),
)
CLOCKS = st.one_of(
    st.just(("", None)),
    st.integers(0, 20_000).map(
        lambda s: (f"[%clk {s // 3600}:{s // 60 % 60:02}:{s % 60:02}]", 1000 * s)
    ),
)


@st.composite
def written_moves(draw) -> tuple[str, tuple]:
    """Generate a move's PGN text and its expected ``(san, eval_cp, clock_ms)`` values."""
    san, (evaluation, eval_cp), (clock, clock_ms) = (
        draw(SANS),
        draw(EVALUATIONS),
        draw(CLOCKS),
    )
    move_number = draw(st.sampled_from(["", "12.", "12. ", "7... "]))
    suffix = draw(st.sampled_from(["", "!", "?!", " $4", "\n"]))
    comment = " ".join(draw(st.permutations([evaluation, clock, draw(COMMENT_TEXTS)])))
    return f"{move_number}{san}{suffix}{{{comment}}}{draw(st.just('') | VARIATIONS)}", (
        san,
        eval_cp,
        clock_ms,
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(written_moves(), max_size=12), min_size=4, max_size=8),
    st.sampled_from(["\n", "\r\n", "\r"]),
)
def test_parses_main_line_from_generated_pgn(spark, games, newline):
    texts = [
        make_game_text(" ".join(text for text, _ in game) + " 1/2-1/2").replace(
            "\n", newline
        )
        for game in games
    ]
    plies = explode_plies(
        parse_games(
            spark.createDataFrame(list(enumerate(texts)), "number int, pgn string")
        )
    )
    expected = [
        (i, ply, *fields)
        for i, game in enumerate(games)
        for ply, (_, fields) in enumerate(game, 1)
    ]
    assert_same_rows(
        plies.select("number", "ply", "san", "eval_cp", "clock_ms"), expected
    )
