"""Tests for the generic operators, against brute-force implementations in plain Python."""

from collections import defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casework.operators import admission, graphs
from casework.operators.admission import find_rejected_claims
from casework.operators.grouping import relational_divide, get_latest_rows
from casework.operators.joins import skewed_left_join, semi_join, anti_join
from casework.operators.numbering import number_rows
from casework.operators.ordered import (
    next_row,
    previous_row,
    running_max,
    running_sum,
    with_window_measures,
)
from tests.support import LARGE_DATA_SETTINGS, make_df, to_sorted_tuples, rows, settings

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def test_semi_join_and_anti_join_are_complementary(spark):
    left = make_df(
        spark, "name string, key int", [("a", 1), ("a", 1), ("b", 2), ("c", None)]
    )
    right = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert rows(semi_join(left, right, "key")) == [("a", 1), ("a", 1)]
    assert rows(anti_join(left, right, "key")) == [("b", 2), ("c", None)]


def test_skewed_left_join_matches_builtin_left_join(spark):
    parents = make_df(spark, "key int, name string", [(1, "a"), (2, "b"), (None, "c")])
    children = make_df(
        spark, "key int, child int", [(1, 7), (1, 7), (1, None), (3, 8), (None, 9)]
    )
    expected = rows(parents.join(children, "key", "left"))
    assert rows(skewed_left_join(parents, children, "key")) == expected


def test_get_latest_rows_keeps_entire_row_including_nulls(spark):
    versions = [("old", 1, 5, 9), (None, 1, 6, 2), ("tied", 1, 6, 1), ("only", 2, 0, 3)]
    history_df = make_df(spark, "value string, key int, at int, id int", versions)
    result_df = get_latest_rows(history_df, ["key"], ["at", "id"])
    assert rows(result_df) == [(None, 1, 6, 2), ("only", 2, 0, 3)]


def test_relational_divide(spark):
    people = make_df(spark, "who int", [(1,), (2,), (3,)])
    pairs = make_df(
        spark, "who int, what string", [(1, "a"), (1, "b"), (2, "a"), (2, "a")]
    )
    assert rows(relational_divide(people, pairs, pairs.select("what"), "who")) == [(1,)]
    empty_df = pairs.limit(0)
    assert rows(
        relational_divide(people, empty_df, empty_df.select("what"), "who")
    ) == rows(people)


@pytest.mark.parametrize("partitions", ["1", "2", "9", "200"])
def test_window_measures_are_independent_of_partition_count(spark, partitions):
    rng, expected = Random(3), []
    for group, size in {"large": 150, "medium": 30, "pair": 2, "single": 1}.items():
        amounts = [
            rng.choice([None, None, -2, 1, rng.randrange(99)]) for _ in range(size)
        ]
        padded = [None, *((amount,) for amount in amounts), None]
        for position, amount in enumerate(amounts):
            prefix = [x for x in amounts[: position + 1] if x is not None]
            total, peak = (sum(prefix), max(prefix)) if prefix else (None, None)
            neighbours = padded[position], padded[position + 2]
            expected.append((group, position or None, amount, total, peak, *neighbours))
    shuffled = rng.sample([row[:3] for row in expected], len(expected))

    with settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": partitions}
    ):
        result_df = with_window_measures(
            make_df(spark, "group string, place int, amount int", shuffled),
            "group",
            ["place"],
            total=running_sum(F.col("amount")),
            peak=running_max(F.col("amount")),
            before=previous_row("amount"),
            after=next_row("amount"),
        )
    assert rows(result_df) == to_sorted_tuples(expected)


def test_window_measures_split_skewed_group_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn("group", F.lit("one"))
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "32"}):
        result_df = with_window_measures(
            skewed_df, "group", ["id"], place=running_sum(F.lit(1))
        )
        partition_sizes = result_df.groupBy(F.spark_partition_id()).agg(
            F.count("place").alias("rows")
        )
        assert max(rows(partition_sizes, "rows")) < (4_000,)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_row_numbers_are_consecutive_per_series_for_any_partition_count(
    spark, partitions
):
    rng, offsets = Random(5), {"a": 0, "b": 2**40}
    records = [(rng.choice("aaabc"), order) for order in rng.sample(range(10_000), 400)]
    counters, expected = dict(offsets), []
    for series, order in sorted(records):
        if series in counters:
            counters[series] += 1
        expected.append((series, order, counters.get(series)))

    offset_cols = {series: F.lit(offset) for series, offset in offsets.items()}
    with settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": partitions}
    ):
        input_df = make_df(spark, "series string, order int", records)
        assert (
            rows(number_rows(input_df, "series", ["order"], offset_cols, "id"))
            == expected
        )


def test_connected_components_handles_long_chains_and_hubs(spark, monkeypatch):
    rng = Random(7)
    nodes = rng.sample(range(-(2**40), 2**40), 280)
    chain = nodes[:200]
    star = nodes[200:277]
    pair = nodes[277:279]
    isolated = nodes[279]
    edges = [*pairwise(chain), *((leaf, star[0]) for leaf in star), pair, pair[::-1]]
    edges += [(isolated, isolated), (isolated, None)]
    rng.shuffle(edges)

    # Limit each task to a few edges at a time to force multiple passes.
    monkeypatch.setattr(graphs, "_BATCHES_PER_CONTRACTION", 2)
    with settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"},
    ):
        labels = rows(
            graphs.connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
    components = defaultdict(list)
    for node, component in labels:
        components[component].append(node)
    assert sorted(components.values()) == sorted(map(sorted, (chain, star, pair)))


@pytest.mark.parametrize("batch_rows", ["5", "10000"])
def test_find_nearest_sources_matches_brute_force_search(
    spark, monkeypatch, batch_rows
):
    rng = Random(11)
    groups = {group: rng.sample(range(40), rng.randint(1, 3)) for group in range(25)}
    groups |= {
        100 + step: pair for step, pair in enumerate(pairwise([30, *range(50, 57)]))
    }
    reached = {source: (0, source) for source in (30, 4, 99)}
    for _ in groups:
        for members in groups.values():
            if candidates := [
                reached[member] for member in members if member in reached
            ]:
                hops, source = min(candidates)
                for member in members:
                    reached[member] = min(
                        reached.get(member, (999, 0)), (hops + 1, source)
                    )

    # Small Arrow batches limit each task to a few memberships at a time, forcing many passes.
    monkeypatch.setattr(graphs, "_BATCHES_PER_CONTRACTION", 1)
    memberships = [
        (member, group) for group, members in groups.items() for member in members
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        result_df = graphs.find_nearest_sources(
            make_df(
                spark,
                "member int, group int",
                [*memberships * 2, (4, None), (77, None)],
            ),
            make_df(spark, "member int", [(30,), (4,), (99,)]),
        )
    assert rows(result_df) == sorted(
        (member, *nearest) for member, nearest in reached.items()
    )


def test_find_nearest_sources_converges_in_few_passes_on_500_hop_chain(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "_relaxed", relax_spy := Mock(wraps=graphs._relaxed))
    chain = [(member, group) for group in range(500) for member in (group, group + 1)]
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = graphs.find_nearest_sources(
            make_df(spark, "member int, group int", chain),
            make_df(spark, "member int", [(0,)]),
        )
    assert rows(result_df) == [(member, member, 0) for member in range(501)]
    assert relax_spy.call_count < 10


def assert_first_come_first_served(spark, batches, **options):
    claimed_keys, conflicts = set(), set()
    for batch_id, keys in enumerate(batches):
        conflicts |= {(batch_id, str(key)) for key in keys & claimed_keys}
        if keys.isdisjoint(claimed_keys):
            claimed_keys |= keys

    claims = [
        (batch_id, str(key)) for batch_id, keys in enumerate(batches) for key in keys
    ]
    rejected = set(
        rows(
            find_rejected_claims(
                make_df(spark, "batch_id bigint, key string", claims), **options
            )
        )
    )
    assert rejected <= conflicts
    assert {batch_id for batch_id, _ in rejected} == {
        batch_id for batch_id, _ in conflicts
    }


@few_examples
@given(
    batches=st.lists(st.sets(st.integers(0, 14), min_size=1, max_size=3), min_size=12)
)
def test_find_rejected_claims_matches_sequential_processing(spark, batches):
    assert_first_come_first_served(spark, batches, head_claims=5)


def test_find_rejected_claims_resolves_long_chain_of_overlapping_batches(spark):
    chain = [{step, step + 1} for step in range(600)]
    assert_first_come_first_served(spark, chain, head_claims=501)


def test_independent_conflict_chains_resolve_in_one_pass(spark, monkeypatch):
    resolve_spy = Mock(wraps=admission._lost_in_tangles)
    monkeypatch.setattr(admission, "_lost_in_tangles", resolve_spy)
    chains = [
        {(chain, step), (chain, step + 1)} for step in range(40) for chain in range(50)
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_first_come_first_served(spark, chains, head_claims=4)
    assert resolve_spy.call_count == 1


def test_conflict_resolution_resumes_in_next_pass_after_memory_limit(spark):
    chain = [{step, step + 1, -1 - step} for step in range(24)]
    dependent_batches = [{-1 - step} for step in range(24)]
    assert_first_come_first_served(spark, chain + dependent_batches, head_claims=6)
