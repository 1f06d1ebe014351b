"""Tests for source mixing: subset-sum budget fitting, per-source targets and seeded sampling."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plyworks.llm import queries
from plyworks.llm.joins import BROADCAST_ROWS_SETTING
from plyworks.llm.knapsack import fit_budget
from plyworks.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from plyworks.runtime.session import configured
from tests.compare import normalize_rows
from tests.llm.corpus import generate_text, make_dataframe


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_minimizes_absolute_error(histogram, budget_share):
    sizes, counts = np.array(list(histogram.items())).T
    budget = int(budget_share * (sizes @ counts))
    selected = fit_budget(sizes, counts, budget)
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(sizes @ selected - budget) == min_error
        and (selected >= 0).all()
        and (selected <= counts).all()
    )


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(1, 5001)
    counts = np.random.default_rng(0).integers(10**6, 10**7, 5000)
    budget = int(sizes @ counts) // 3
    selected = fit_budget(sizes, counts, budget)
    assert sizes @ selected == budget and selected / counts == pytest.approx(
        1 / 3, abs=0.02
    )


def test_cyclic_weights_follow_source_order_across_partitions(spark):
    names = [
        *sorted(
            f"{prefix}{n}"
            for prefix in ("Z", "a", "\uffff", "\U0001f600")
            for n in range(50)
        ),
        None,
    ]
    sources_df = spark.createDataFrame(
        [(name,) for name in reversed(names)], "source string"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weighted = (
            cyclic_weights(1, 2, 3)(sources_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert {row.source: row.weight for row in weighted} == {
        name: 1 + rank % 3 for rank, name in enumerate(names)
    }
    assert len({row.task for row in weighted}) > 1


def test_unused_budget_of_small_source_is_redistributed(spark):
    rows = [
        (0, generate_text(0, 10), "tiny"),
        (1, generate_text(1, 50), "unnamed"),
        (2, None, "large"),
    ]
    rows += [
        (n, generate_text(n, 10), "large" if n < 70 else None) for n in range(10, 100)
    ]
    weight_fn = named_weights({"tiny": 5, "large": 1, None: 2})
    plan_df = plan_mix(make_dataframe(spark, "documents", rows), weight_fn).selectExpr(
        "*", "size * copies AS taken"
    )
    assert normalize_rows(
        plan_df.groupBy("document.source", "source_size", "target").sum("taken")
    ) == normalize_rows(
        [
            ("tiny", 10, 30.0, 30),
            ("unnamed", 50, 0.0, 0),
            ("large", 600, 310.0, 310),
            (None, 300, 620.0, 620),
        ]
    )


def test_sampling_depends_on_seed_but_not_on_physical_plan(spark):
    input_df = make_dataframe(
        spark, "documents", [(n, "same size", "only") for n in range(300)]
    )

    def sample_doc_ids(seed: int) -> list:
        return normalize_rows(
            mix_sources(
                input_df, cyclic_weights(1), budget_share=0.4, seed=seed
            ).select("doc_id")
        )

    baseline = sample_doc_ids(1)
    with configured(
        spark, {"spark.sql.shuffle.partitions": "3", BROADCAST_ROWS_SETTING: "-1"}
    ):
        assert sample_doc_ids(1) == baseline
    assert len(set(baseline)) == 120 and sample_doc_ids(2) != baseline


def test_upsampling_repeats_entire_rows(spark):
    rows = [
        (None, generate_text(1, 100_000), "a"),
        (2, "two words", None),
        (2, "two words", None),
        (3, None, None),
    ]
    input_df = make_dataframe(spark, "documents", rows)
    mixed_df = mix_sources(input_df, cyclic_weights(1, 2, 3))
    assert mixed_df.columns == input_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {None: 1, 2: 6, 3: 1}


def test_sample_sources_are_within_one_word_of_target(spark, sample):
    mixed = queries.source_mix(spark, sample).toPandas()
    totals = mixed.groupby(["source_size", "target"], as_index=False).taken.sum()
    assert (totals.taken - totals.target).abs().max() <= 1 and (
        mixed.taken <= 3 * mixed["size"]
    ).all()
