"""Test player rating history against hand-computed results."""

from plyworks.operators.players import player_rating_history
from plyworks.runtime.session import create_local_df
from plyworks.schemas import PGN_TEXTS
from tests.compare import assert_same_rows
from tests.odd_tables import make_game_text, make_text_rows


def test_rating_history_includes_games_with_missing_time_or_date(spark):
    game_tags = [
        {"WhiteElo": "1530", "Date": "2024.03.20"},
        {"WhiteElo": "1500", "UTCDate": "2024.03.02", "UTCTime": "10:00:00"},
        {"WhiteElo": "1510", "Date": "2024.05.??"},
        {"WhiteElo": "1400"},
    ]
    texts = [
        make_game_text(Site=f"x/{i}", White="Ann", Black="Bo", **tags)
        for i, tags in enumerate(game_tags)
    ]
    history_df = player_rating_history(
        create_local_df(spark, make_text_rows(texts), PGN_TEXTS)
    ).drop("player", "time_control")
    expected = [
        ("2024-03", 2, 1500, 1530, 1530, None),
        ("2024-05", 1, 1510, 1510, 1510, -20),
    ]
    assert_same_rows(history_df, [*expected, ("unknown", 1, 1400, 1400, 1400, None)])
