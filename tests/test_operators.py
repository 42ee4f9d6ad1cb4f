"""Tests for the generic DataFrame operators, using brute-force references and skewed data."""

from collections import Counter, defaultdict
from fractions import Fraction
from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from hearthlog.operators.frames import filter_without_pushdown
from hearthlog.operators.graphs import connected_components, resolve_parent_chains
from hearthlog.operators.percentiles import compute_percentiles, count_values
from hearthlog.operators.running import max_before, sum_before
from hearthlog.operators.skew import skew_join, find_skewed_groups
from hearthlog.sources.scratch import materialize
from tests.support import assert_rows, create_df, physical_plan, collect_rows

ROW_SCHEMA = "id INT, key STRING, place INT, amount BIGINT"


@pytest.fixture(scope="module")
def lopsided_rows():
    rng = Random(1)

    def sample_key():
        return rng.choice(["hot"] * 6 + [None] * 3 + [f"k{rng.randrange(100)}"])

    amounts = [None, *range(-50, 50)]
    return [
        (n, sample_key(), rng.randrange(3), rng.choice(amounts)) for n in range(4000)
    ]


@pytest.fixture(params=["small", "huge"])
def small_and_huge(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def largest_partition_share(df):
    sizes = Counter(
        row[0] for row in collect_rows(df.select(spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.usefixtures("as_if_huge", "many_partitions")
class TestLargeGroups:
    def test_only_groups_exceeding_partition_size_are_skewed(
        self, spark, lopsided_rows
    ):
        df = create_df(spark, lopsided_rows, ROW_SCHEMA)
        skewed_df = df.filter(find_skewed_groups(df, ["key"]).is_member)
        assert_rows(skewed_df.select("key").distinct(), [("hot",), (None,)])
        assert not find_skewed_groups(df, ["id"])
        assert not find_skewed_groups(df.filter("id < 0"), ["key"])

    def test_running_aggregates_carry_across_partitions(self, spark, lopsided_rows):
        prior_amounts = defaultdict(list)
        expected_sums = []
        expected_maxima = []
        for row_id, key, _, amount in sorted(
            lopsided_rows, key=lambda row: (row[2], row[0])
        ):
            expected_sums.append((row_id, sum(prior_amounts[key])))
            expected_maxima.append((row_id, max(prior_amounts[key], default=None)))
            prior_amounts[key] += [] if amount is None else [amount]
        df = create_df(spark, lopsided_rows, ROW_SCHEMA)
        order_cols = ["place", "id"]
        running_sum_df = sum_before(df, ["key"], order_cols, total=col("amount"))
        assert_rows(running_sum_df.select("id", "total"), expected_sums)
        assert largest_partition_share(running_sum_df) < 0.4
        running_max_df = max_before(df, ["key"], order_cols, highest=col("amount"))
        assert_rows(running_max_df.select("id", "highest"), expected_maxima)

    def test_salted_join_does_not_drop_or_duplicate_rows(self, spark, lopsided_rows):
        labels = {"hot": "H", None: "N", "k1": "K", "absent": "A"}
        df = create_df(spark, lopsided_rows, ROW_SCHEMA)
        lookup_df = create_df(spark, labels.items(), "key STRING, label STRING")
        joined_df = skew_join(df, lookup_df, ["key"], "id", "left")
        assert_rows(joined_df, [(*row, labels.get(row[1])) for row in lopsided_rows])
        assert largest_partition_share(joined_df) < 0.4
        unmatched_df = skew_join(df, lookup_df, ["key"], "id", "left_anti")
        assert_rows(
            unmatched_df, [row for row in lopsided_rows if row[1] not in labels]
        )


def test_skew_join_broadcasts_small_lookup_table(spark, lopsided_rows):
    df = create_df(spark, lopsided_rows, ROW_SCHEMA)
    lookup_df = materialize(df.groupBy("key").count())
    plan = physical_plan(skew_join(df, lookup_df, ["key"], "id", "left"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_filter_without_pushdown_evaluates_parsed_column_once(spark):
    parsed_df = spark.range(30).selectExpr("regexp_extract(id, '(1.)') AS teen")
    filtered_df = filter_without_pushdown(
        parsed_df, expr("teen > '15' AND teen < '18'")
    )
    assert physical_plan(filtered_df).count("regexp_extract") == 1
    assert_rows(filtered_df, [("16",), ("17",)])


def test_percentiles_are_exact(spark):
    rng = Random(2)
    groups = {
        "single": [7],
        "equal": [5] * 40,
        "one bin": [10**12 + rng.randrange(1000) for _ in range(101)],
        "far apart": [-(10**17), 10**17 + 1],
        None: [rng.randrange(-3, 4) * 10 ** rng.randrange(9) for _ in range(500)],
    }
    fractions = {"p0": 0, "p10": 0.1, "p50": 0.5, "p9999": 0.9999, "p100": 1}

    def exact_percentile(values, fraction):
        lower_index, weight = divmod(Fraction(str(fraction)) * (len(values) - 1), 1)
        low, high = (sorted(values) + [0])[lower_index : lower_index + 2]
        return low + (high - low) * weight

    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    counts_df = count_values(
        create_df(spark, rows, "key STRING, x BIGINT"), ["key"], col("x")
    )
    actual = {
        key: stats
        for key, *stats in collect_rows(
            compute_percentiles(counts_df, ["key"], fractions)
        )
    }
    assert actual == {
        key: [
            pytest.approx(mean(values)),
            *[exact_percentile(values, f) for f in fractions.values()],
        ]
        for key, values in groups.items()
    }


@pytest.mark.usefixtures("small_and_huge")
def test_resolve_parent_chains_handles_roots_dangling_parents_and_cycles(spark):
    rng = Random(3)
    parents = {
        n: rng.choice([None, -1, *rng.sample(range(300), 30)]) for n in range(300)
    }
    parents |= {1000: None} | {n + 1: n for n in range(1000, 1200)}
    parents |= {n: n + 1 for n in range(2000, 2100)} | {2100: 2036, 3000: 3000}

    def resolve_chain(start):
        path = [start]
        while (parent := parents[path[-1]]) in parents:
            if parent in path:
                return start, "cycle", min(path[path.index(parent) :]), None
            path.append(parent)
        return start, "root" if parent is None else "dangling", path[-1], len(path) - 1

    nodes_df = create_df(spark, parents.items(), "node INT, parent INT")
    assert_rows(resolve_parent_chains(nodes_df), map(resolve_chain, parents))


@pytest.mark.usefixtures("small_and_huge")
def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    edges += [(n, n + 1) for n in range(1000, 1300)] + [
        (2000, n) for n in range(2000, 2500)
    ]
    expected = []
    for edge in map(set, edges):
        if len(edge) == 2:
            to_merge = [group for group in expected if group & edge]
            expected = [group for group in expected if not group & edge] + [
                edge.union(*to_merge)
            ]

    actual = defaultdict(set)
    labels = collect_rows(
        connected_components(create_df(spark, [*edges, (9000, 9000)], "a INT, b INT"))
    )
    for node, component in labels:
        actual[component].add(node)
    assert len(labels) == sum(map(len, expected))
    assert sorted(actual.values(), key=min) == sorted(expected, key=min)
