"""Test that models score the expected rows, beat simple baselines on held-out games and avoid data leakage."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from plyworks.models import engine_like, recommendations
from plyworks.queries import learning
from plyworks.queries.statements import prepend_ctes
from tests.compare import assert_same_rows, read_table, normalize_rows, run_sql
from tests.odd_tables import (
    game_row,
    make_game_text,
    make_ply_row,
    make_text_rows,
    write_tables,
)
from tests.slow_files import bucket

MOVE_KEY = ["corpus_id", "game_id", "ply"]
PROBABILITY_COLUMNS = {"1-0": "p_white", "1/2-1/2": "p_draw", "0-1": "p_black"}


@pytest.fixture(scope="module", params=["odd", "large_sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def moves(folder) -> pd.DataFrame:
    """Return every ply of the valid games, with its centipawn loss and its game's holdout flag."""
    sql = "FROM game_plies JOIN move_quality USING (corpus_id, game_id, ply, side)"
    plies = run_sql(folder, prepend_ctes(sql)).to_pandas()
    return plies.assign(
        held_out=plies.game_id.map(
            {game_id: bucket(game_id) >= 0.8 for game_id in plies.game_id.unique()}
        )
    )


def assert_columns_match(
    result: pd.DataFrame, expected: pd.DataFrame, columns: list[str]
) -> None:
    assert len(expected)
    assert_same_rows(
        result[columns].itertuples(index=False),
        expected[columns].itertuples(index=False),
    )


def test_win_probabilities(spark, folder, large_sample, moves):
    eligible = moves[moves.result.isin(PROBABILITY_COLUMNS) & moves.eval_cp.notna()]
    result = learning.win_probability_model(spark, folder).toArrow().to_pandas()
    assert_columns_match(result, eligible[eligible.held_out], [*MOVE_KEY, "result"])
    probs = result[list(PROBABILITY_COLUMNS.values())]
    assert (probs > 0).all(axis=None) and np.allclose(
        probs.sum(axis=1), 1, rtol=0, atol=1e-9
    )
    if folder == large_sample:
        label_probs = sum(
            result[column] * (result.result == label)
            for label, column in PROBABILITY_COLUMNS.items()
        )
        class_priors = eligible[~eligible.held_out].result.value_counts(normalize=True)
        assert (
            -np.log(label_probs).mean()
            <= 0.9 * -np.log(result.result.map(class_priors)).mean()
        )


def test_blunder_risks(spark, folder, large_sample, moves):
    result = learning.blunder_risk_model(spark, folder).toArrow().to_pandas()
    assert_columns_match(
        result, moves[moves.held_out & moves.cp_loss.notna()], [*MOVE_KEY, "is_blunder"]
    )
    assert result.risk.between(0, 1).all()
    if folder == large_sample:
        blunder_count = result.is_blunder.sum()
        mean_blunder_rank = result.risk.rank()[result.is_blunder].mean()
        roc_auc = (mean_blunder_rank - (blunder_count + 1) / 2) / (
            len(result) - blunder_count
        )
        assert roc_auc >= 0.65
        assert 0.85 <= result.risk.sum() / blunder_count <= 1.15


def test_rating_estimates(spark, folder, large_sample, moves):
    games = moves.assign(elo=(moves.white_elo + moves.black_elo) / 2).groupby(
        MOVE_KEY[:2], as_index=False
    )
    games = games.agg(
        evaluated=("eval_cp", "count"), elo=("elo", "max"), held_out=("held_out", "max")
    )
    games = games[games.evaluated >= 20]
    result = learning.rating_estimate_model(spark, folder).toArrow().to_pandas()
    assert_columns_match(result, games[games.held_out | games.elo.isna()], MOVE_KEY[:2])
    assert np.isfinite(result.estimated_elo).all()
    if folder == large_sample:
        predictions = result.estimated_elo, games[~games.held_out].elo.mean()
        rmse, baseline_rmse = (
            ((result.actual_elo - prediction) ** 2).mean() ** 0.5
            for prediction in predictions
        )
        assert rmse <= 0.9 * baseline_rmse


def test_opening_move_predictions(spark, folder, large_sample, moves):
    eligible = moves[(moves.ply <= 12) & moves.fen_before.notna()]
    result = learning.opening_move_model(spark, folder).toArrow().to_pandas()
    training = eligible[~eligible.held_out]
    assert_columns_match(result, eligible[eligible.held_out], [*MOVE_KEY, "san"])
    assert result.predicted_san.isin(training.san).all()
    if folder == large_sample:
        baseline_san = result.ply.map(
            training.groupby("ply").san.agg(lambda sans: sans.mode()[0])
        )
        assert (result.predicted_san == result.san).mean() >= 2.5 * (
            baseline_san == result.san
        ).mean()


def test_held_out_labels_do_not_leak_into_training(spark, odd, tmp_path):
    flipped_results = {"1-0": "0-1", "0-1": "1-0"}
    games = [
        (
            game | {"result": flipped_results.get(game["result"], game["result"])}
            if bucket(game["game_id"]) >= 0.8
            else game
        )
        for game in read_table(odd, "games").to_pylist()
    ]
    flipped_dir = write_tables(
        tmp_path, games=games, plies=read_table(odd, "plies").to_pylist()
    )
    assert_same_rows(
        *(
            learning.win_probability_model(spark, folder).drop("result")
            for folder in (odd, flipped_dir)
        )
    )


def test_opening_clusters_converge_with_low_inertia(spark, large_sample):
    result = learning.opening_clusters(spark, large_sample).toArrow()
    profiles_sql = """SELECT eco, count(*), avg((result = '1-0')::INT), avg((result = '1/2-1/2')::INT), avg(ply_count)
                  FROM games WHERE eco NOT IN ('', '?') GROUP BY eco HAVING count(*) >= 5"""
    assert_same_rows(result.drop("cluster_id"), run_sql(large_sample, profiles_sql))
    features = result.to_pandas().set_index("cluster_id")[
        ["white_win_rate", "draw_rate", "avg_ply_count"]
    ]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby("cluster_id").mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == features.index).all()
    assert squared_distances.min(axis=1).sum() <= 0.6 * (features.to_numpy() ** 2).sum()


def test_openings_with_identical_features_form_one_cluster(spark, tmp_path):
    games = [game_row(str(i), eco=f"A0{i % 3}") for i in range(15)]
    result = learning.opening_clusters(spark, write_tables(tmp_path, games=games))
    assert normalize_rows(result.select("cluster_id")) == [(0,)] * 3


def test_recommends_held_out_opening(spark, tmp_path):
    texts, expected = [], []
    for i in range(24):
        preferred_ecos = [f"{'ABC'[i % 3]}0{code}" for code in range(4)]
        held_out_eco = preferred_ecos.pop(i % 4)
        players = {"White": f"w{i}", "Black": f"b{i}"}
        texts += [
            make_game_text(Site=f"x/{i}{eco}", ECO=eco, Result="1/2-1/2", **players)
            for eco in [*preferred_ecos, "?"]
        ]
        expected += [(player, 1, held_out_eco) for player in players.values()]
    result = learning.opening_recommendations(
        spark, write_tables(tmp_path, pgn_texts=make_text_rows([*texts, None]))
    )
    assert_same_rows(result.select("player", "place", "eco"), expected)


def test_recommendations_rank_unplayed_openings_based_on_played_ones(spark, folder):
    played_sql = "SELECT player, upper(trim(eco)) FROM feed_seats WHERE is_latest"
    played = set(normalize_rows(run_sql(folder, prepend_ctes(played_sql))))
    result = (
        learning.opening_recommendations(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values(["player", "place"])
    )
    assert played.isdisjoint(zip(result.player, result.eco))
    assert played.issuperset(zip(result.player, result.because_of))
    assert (result.place == result.groupby("player").cumcount() + 1).all()
    assert not (result.groupby("player").score.diff() > 0).any()


def test_lowercase_eco_code_counts_as_played(spark, tmp_path):
    played = [
        ("Ann", "A00"),
        ("Ann", " b12"),
        ("Bo", "A00"),
        ("Bo", "B12"),
        ("Bo", "C20"),
    ]
    texts = [
        make_game_text(Site=f"x/{i}", White=player, Black=f"p{i}", ECO=eco)
        for i, (player, eco) in enumerate(played)
    ]
    result = learning.opening_recommendations(
        spark, write_tables(tmp_path, pgn_texts=make_text_rows(texts))
    )
    assert normalize_rows(result.where("player = 'Ann'").select("eco")) == [("C20",)]


@pytest.mark.parametrize("loyalty, least_gain", [(0.7, 0.2), (0.0, -0.1)])
def test_hit_rate_beats_popularity_baseline_when_players_have_preferences(
    spark, loyalty, least_gain
):
    rng, rows, held_out = random.Random(2), [], {}
    for i in range(600):
        preferred_codes = range(10 * (i % 8), 10 * (i % 8) + 8)
        popular_codes = rng.choices(range(80), [1 / rank for rank in range(1, 81)], k=8)
        codes = list(
            {
                rng.choice(preferred_codes) if rng.random() < loyalty else code
                for code in popular_codes
            }
        )
        held_out[str(i)] = codes.pop(rng.randrange(len(codes)))
        rows.append((str(i), codes, [1.0] * len(codes)))
    players = spark.createDataFrame(
        rows, "player string, codes array<int>, affinities array<double>"
    ).coalesce(1)
    recommended = recommendations.recommend(
        recommendations.fit(players), players
    ).collect()
    model_hits = sum(
        row.eco == recommendations.ECO_CODES[held_out[row.player]]
        for row in recommended
    )
    ranking = [
        code
        for code, _ in Counter(
            code for _, codes, _ in rows for code in codes
        ).most_common()
    ]
    baseline_hits = sum(
        held_out[player] in [code for code in ranking if code not in codes][:5]
        for player, codes, _ in rows
    )
    assert (model_hits - baseline_hits) / len(rows) > least_gain


def test_small_peer_group_statistics_shrink_toward_global_statistics(spark):
    rng = random.Random(4)
    rows = [
        ("1600-1999", "blitz", rng.uniform(20, 90), rng.uniform(0.2, 0.6), 1.0)
        for _ in range(300)
    ]
    rows += [("2400+", "rapid", 60.0, 0.35, 1.0)] * 8 + [
        ("2400+", "rapid", 50.0, 0.4, 1.0)
    ]
    schema = "rating_band string, time_control string, avg_loss double, best_move_share double, think_spread double"
    scored = engine_like.compute_suspicion_scores(spark.createDataFrame(rows, schema))
    assert 0 < scored.where("peers = 9 AND avg_loss = 50").first().accuracy_z < 0.5


def test_engine_like_play_has_low_flag_rate_and_flags_only_valid_games(
    spark, folder, moves
):
    valid_sides = set(
        moves[["corpus_id", "game_id", "side"]].itertuples(index=False, name=None)
    )
    flagged = normalize_rows(
        learning.engine_like_play(spark, folder).select("corpus_id", "game_id", "side")
    )
    assert len(set(flagged) & valid_sides) == len(flagged) < 0.02 * len(valid_sides)


def test_simulated_engine_has_highest_suspicion_score(spark, tmp_path):
    rng, plies = random.Random(5), []
    for i in range(60):
        evaluation, clocks = 0, [600_000, 600_000]
        for ply in range(1, 61):
            is_engine = i == 0 and ply % 2 == 0
            evaluation += (-1) ** ply * int(
                rng.expovariate(1 / (3 if is_engine else 45))
            )
            clocks[ply % 2] -= (
                rng.randint(4000, 5000) if is_engine else int(rng.expovariate(1 / 5000))
            )
            plies.append(
                make_ply_row(
                    f"g{i}",
                    ply,
                    eval_cp=evaluation,
                    clock_ms=clocks[ply % 2] if i < 55 else None,
                )
            )
    folder = write_tables(
        tmp_path, games=[game_row(f"g{i}") for i in range(60)], plies=plies + plies[:60]
    )
    flagged = sorted(
        learning.engine_like_play(spark, folder).collect(),
        key=lambda row: -row.suspicion,
    )
    assert (flagged[0].game_id, flagged[0].side) == ("g0", "black")
    assert len(flagged) <= 4
