"""Scalability tests for query plans: shuffle counts, scan pruning and data skew handling."""

import random
import re
import statistics
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from plyworks.functions.fen import START_POSITION
from plyworks.operators import duplicates, players, skew
from plyworks.operators.filters import CorpusFilter
from plyworks.operators.games import collect_move_lists
from plyworks.queries.catalog import QUERIES
from plyworks.queries.statements import load_statement
from plyworks.runtime.session import (
    ALWAYS_LARGE_SETTING,
    MAX_OPEN_FILES_SETTING,
    configured,
    create_local_df,
)
from plyworks.schemas import GAMES, PGN_TEXTS, PLIES
from plyworks.sinks.corpus_store import CorpusStore
from tests.compare import assert_matches_sql, assert_same_rows
from tests.costs import measure_peak_task_bytes
from tests.odd_tables import (
    SMALL_ROW_LIMIT,
    game_row,
    make_game_text,
    make_ply_row,
    make_text_rows,
    write_tables,
)


@pytest.fixture
def no_broadcasts(spark):
    """Plan queries as if the tables were too large to broadcast, coalesce or repartition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings | {ALWAYS_LARGE_SETTING: "true"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


@pytest.fixture
def heaviest_keys(spark, monkeypatch):
    """Record the maximum left-side row count per join key for each join on column names without a broadcast hint."""
    df_class = type(spark.range(0))
    max_key_counts = []
    original_join = df_class.join

    def spy_join(left_df, right_df, on=None, how=None):
        is_broadcast = (
            right_df._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"
        )
        if isinstance(on, str | list) and not is_broadcast:
            max_key_counts.append(
                left_df.groupBy(on).count().agg(F.max("count")).first()[0] or 0
            )
        return original_join(left_df, right_df, on, how)

    monkeypatch.setattr(df_class, "join", spy_join)
    with configured(spark, {skew.SKEW_THRESHOLD_SETTING: "100"}):
        yield max_key_counts


@pytest.mark.parametrize("is_large", [True, False])
@pytest.mark.parametrize(
    "name, if_small, if_large",
    [
        ("parse_annotations", 1, 0),
        ("sample_games", 0, 0),
        ("game_accuracy", 1, 1),
        ("turning_points", 2, 2),
        ("opening_tree", 3, 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, odd, no_broadcasts, plan_of, name, if_small, if_large, is_large
):
    with configured(spark, {ALWAYS_LARGE_SETTING: str(is_large).lower()}):
        plan = plan_of(QUERIES[name](spark, odd))
    assert len(re.findall(r"\bExchange ", plan)) == (if_large if is_large else if_small)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_parse_annotations_skips_tag_map_and_parses_moves_once(
    spark, odd, no_broadcasts, plan_of
):
    plan = plan_of(QUERIES["parse_annotations"](spark, odd))
    assert "tags#" not in plan and plan.count("\\G(?:") == 1


@pytest.mark.parametrize(
    "name", ["position_depths", "opening_novelties", "opening_move_model"]
)
def test_start_position_does_not_cause_join_skew(spark, tmp_path, heaviest_keys, name):
    game_ids = [f"{i * 7919:x}-game" for i in range(2000)]
    plies = [
        make_ply_row(game_id, 1, fen_before=START_POSITION) for game_id in game_ids
    ]
    plies += [
        make_ply_row(game_id, 2, san="e5", fen_before=game_id) for game_id in game_ids
    ]
    QUERIES[name](
        spark, write_tables(tmp_path, games=map(game_row, game_ids), plies=plies)
    )
    hot_key_row_count = 700 if name == "opening_move_model" else 2000
    assert 0 < max(heaviest_keys) < hot_key_row_count / 4


def test_player_with_many_opponents_does_not_cause_join_skew(spark, heaviest_keys):
    texts = [
        make_game_text(Site=f"x/{i}", White="Bot", Black=f"p{i}", Result="1-0")
        for i in range(300)
    ]
    players.player_strength(
        create_local_df(spark, make_text_rows(texts), PGN_TEXTS), updates=2
    )
    assert max(heaviest_keys) == 1


def test_filtered_read_prunes_partitions_and_columns(spark, tmp_path, plan_of):
    store = CorpusStore(spark, str(tmp_path))
    store.write_games(
        create_local_df(
            spark, [game_row("a"), game_row("b", rating_band="2400+")], GAMES
        )
    )
    plan = plan_of(
        store.games.read()
        .filter(CorpusFilter("2400+", "blitz").condition())
        .select("eco")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2400\+", plan)
    assert (
        "EqualTo(time_control,blitz)" in plan
        and "struct<eco:string,time_control:string>" in plan
    )


def test_corpus_slice_task_memory_is_bounded(spark, tmp_path):
    def measure_peak_memory(ply_count: int) -> int:
        games = [game_row("g", rating_band="1600-1999", time_control="blitz")]
        # A synthetic position, long enough for the plies to exceed the sorter's first memory page.
        position = "8/" * 2000
        (work_dir := tmp_path / str(ply_count)).mkdir()
        input_dir = write_tables(
            work_dir,
            games=games,
            plies=[make_ply_row("g", n, fen_before=position) for n in range(ply_count)],
        )
        peak_bytes = measure_peak_task_bytes(
            spark,
            partial(
                QUERIES["derive_corpus_slice"], spark, input_dir, f"{work_dir}/out"
            ),
        )
        assert (
            CorpusStore(spark, f"{work_dir}/out/slice").plies.read().count()
            == ply_count
        )
        return peak_bytes

    assert measure_peak_memory(50_000) < measure_peak_memory(500) + 2**20


def test_write_preserves_all_rows_when_corpora_exceed_open_file_limit(spark, tmp_path):
    plies_df = create_local_df(
        spark,
        [make_ply_row("g", ply, corpus_id=f"c{ply % 5}") for ply in range(50)],
        PLIES,
    ).coalesce(1)
    store = CorpusStore(spark, str(tmp_path))
    with configured(spark, {MAX_OPEN_FILES_SETTING: "2"}):
        original_settings = spark.conf.getAll
        store.write_plies(plies_df)
        assert spark.conf.getAll == original_settings
    assert_same_rows(store.plies.read(), plies_df)
    assert len(store.plies.read().inputFiles()) == 5


def test_salted_join_distributes_hot_key_across_partitions(no_broadcasts, skewed):
    joined_df = skew.salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], spread_by=["id"]
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 30_000 / 4
    assert sum(total for _, _, total in partition_stats) == 10_000**2 + 20_000


def test_lookup_join_uses_broadcast_when_small_and_skew_join_when_large(
    spark, skewed, plan_of
):
    lookup_df = skewed.groupBy("key").count()
    assert "BroadcastHashJoin" in plan_of(
        skew.lookup_join(skewed, lookup_df, ["key"], "left")
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, skew_join_settings):
        assert "skew=true" in plan_of(
            skew.lookup_join(skewed, lookup_df, ["key"], "left")
        )


def test_collect_move_lists_avoids_sort_merge_join_on_skewed_game_id(
    spark, no_broadcasts, plan_of
):
    game_id_expr = "if(id % 3 = 0, '?', string(id DIV 60))"
    column_exprs = [
        "'club'",
        game_id_expr,
        "int(id % 60)",
        "'white'",
        "string(id)",
        "''",
        "''",
        "0",
        "0",
    ]
    move_lists_df = collect_move_lists(
        spark.range(36_000).selectExpr(*column_exprs).toDF(*PLIES.names), "san"
    )
    assert "SortMergeJoin" not in plan_of(move_lists_df)
    assert_same_rows(move_lists_df.groupBy(F.size("moves")).count(), [(40, 600)])


@pytest.mark.parametrize("name", ["position_stats", "move_quality"])
def test_results_match_when_hot_keys_exceed_broadcast_limit(
    spark, odd, no_broadcasts, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 3)
    with configured(spark, {skew.SKEW_THRESHOLD_SETTING: SMALL_ROW_LIMIT}):
        assert_matches_sql(QUERIES[name](spark, odd), odd, load_statement(name))


def test_lower_median_is_exact(spark):
    group_sizes = [1, 2, 3, 4, 1000, 150_000, 150_001]
    df = spark.createDataFrame(
        [(size,) for size in group_sizes], "size int"
    ).selectExpr("size", "explode(sequence(1, size)) AS n")
    medians_df = skew.lower_median(
        df.repartition(8).selectExpr("size", "pow(n, 2) % 1000003 AS value"),
        ["size"],
        "value",
    )
    assert_same_rows(
        medians_df,
        [
            (size, statistics.median_low(n**2.0 % 1000003 for n in range(1, size + 1)))
            for size in group_sizes
        ],
    )


def test_similar_games_finds_all_pairs_at_threshold_and_with_many_duplicates(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(11)
    position_sets = {
        f"g{i:02}": set(rng.sample(range(40), rng.randint(20, 35))) for i in range(50)
    }
    position_sets |= {f"copy{i:02}": set(range(21 if i % 2 else 35)) for i in range(30)}
    plies = [
        make_ply_row(game_id, 13 + offset, fen_before=f"p{position}")
        for game_id in position_sets
        for offset, position in enumerate(position_sets[game_id])
    ]
    jaccard_by_pair = {
        (a, b): len(position_sets[a] & position_sets[b])
        / len(position_sets[a] | position_sets[b])
        for a, b in combinations(sorted(position_sets), 2)
    }
    for module in skew, duplicates:
        monkeypatch.setattr(module, "TILE_MEMBERS", 4)
    result_df = QUERIES["similar_games"](spark, write_tables(tmp_path, plies=plies))
    assert_same_rows(
        result_df,
        [
            ("club", a, "club", b, similarity)
            for (a, b), similarity in jaccard_by_pair.items()
            if similarity >= 0.6
        ],
    )


def test_corpus_overwrite_task_memory_is_bounded(spark, tmp_path):
    store = CorpusStore(spark, str(tmp_path), ["corpus_id"])
    corpus_ids = ["0", "1", "2"]
    games_df = create_local_df(
        spark, [game_row("g", corpus_id=corpus_id) for corpus_id in corpus_ids], GAMES
    )
    # A synthetic position, long enough for the plies to exceed the sorter's first memory page.
    column_exprs = [
        "string(id % 3)",
        "'g'",
        "int(id)",
        "'white'",
        "'e4'",
        "''",
        "repeat('8/', 500) || id",
        "0",
        "0",
    ]

    def measure_peak_memory(ply_count: int) -> int:
        plies_df = (
            spark.range(ply_count, numPartitions=1)
            .selectExpr(*column_exprs)
            .toDF(*PLIES.names)
        )
        peak_bytes = measure_peak_task_bytes(
            spark, partial(store.write, games_df, plies_df, corpus_ids)
        )
        assert store.plies.read(corpus_ids).count() == ply_count and not any(
            map(store.is_unfinished, corpus_ids)
        )
        return peak_bytes

    assert measure_peak_memory(200_000) < measure_peak_memory(2000) + 2**20
