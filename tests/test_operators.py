"""Tests for the generic operators against brute-force results on skewed inputs."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.builders import january_timestamp, create_df_from_tuples
from tests.comparison import records
from trendlake.operators import (
    cooccurrence,
    graph,
    joins,
    keyed,
    ranking,
    similarity,
    timeline,
)
from trendlake.operators.subtotals import with_subtotals


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


def test_latest_per_key_keeps_whole_row_and_ranks_nulls_lowest(spark):
    df = create_df_from_tuples(
        spark,
        [("a", 2, None), ("a", 1, "x"), ("b", None, "z"), ("b", 0, "y")],
        "k string, t int, v string",
    )
    assert records(keyed.latest_per_key(df, ["k"], ["t"])) == [
        ("a", 2, None),
        ("b", 0, "y"),
    ]


def test_merge_overwrites_with_nulls_and_keeps_unmatched_rows(spark):
    target_df = create_df_from_tuples(
        spark, [(1, "old"), (2, "kept")], "k int, v string"
    )
    batch_df = create_df_from_tuples(spark, [(1, None), (3, "new")], "k int, v string")
    assert records(keyed.merge_rows(target_df, batch_df, ["k"])) == [
        (1, None),
        (2, "kept"),
        (3, "new"),
    ]


def test_subtotals_distinguish_null_group_from_total(spark):
    df = create_df_from_tuples(spark, [("a", 1), (None, 2)], "axis string, n int")
    assert records(with_subtotals(df, ["axis"], [F.sum("n")])) == [
        (None, 2),
        ("ALL", 3),
        ("a", 1),
    ]
    assert records(with_subtotals(df.where("n > 2"), ["axis"], [F.sum("n")])) == []


@pytest.mark.parametrize("session", ["spark", "wide_spark"])
def test_running_totals_accumulate_across_partitions(request, session, draw):
    rows = [
        (draw.choice(["hot"] * 6 + ["a", "b", None]), position, draw.randint(-5, 9))
        for position in range(500)
    ]
    expected = set()
    for key in {row[0] for row in rows}:
        group = [row for row in reversed(rows) if row[0] == key]
        sums = list(accumulate(row[2] for row in group))
        expected |= {(*row, total, sums[-1]) for row, total in zip(group, sums)}
    df = create_df_from_tuples(
        request.getfixturevalue(session), rows, "k string, place int, n long"
    )
    assert (
        set(
            records(
                ranking.with_running_totals(
                    df, ["k"], [desc("place")], {"sum": col("n")}
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("count", [2, 1500])
def test_top_per_group_with_small_and_large_limits(wide_spark, count):
    df = wide_spark.range(4000).withColumn("k", col("id") % 2)
    expected = [(i, i % 2, i // 2 + 1) for i in range(2 * count)]
    assert records(ranking.top_per_group(df, ["k"], ["id"], "rank", count)) == expected


def test_exact_percentiles_with_heavy_ties(wide_spark, draw):
    groups = {
        "hot": [draw.choice([0.0, draw.random()]) for _ in range(400)],
        "one": [3.0],
        "two": [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    result_df = ranking.exact_percentiles(
        create_df_from_tuples(wide_spark, rows, "k string, v double"),
        ["k"],
        col("v"),
        quantiles,
    )
    assert {key: values for key, *values in records(result_df)} == {
        key: pytest.approx(np.quantile(values, list(quantiles.values())))
        for key, values in groups.items()
    }


def test_scd2_versions_span_days_and_gaps(wide_spark, draw):
    hours = [hour for hour in range(0, 900, 7) if hour % 200 < 90]
    observations = [
        (january_timestamp(1, hour), draw.choice(["a"] * 5 + ["b", None]))
        for hour in hours
    ]
    runs = [
        (value, [ts.replace(tzinfo=None) for ts, _ in run])
        for value, run in groupby(observations, lambda obs: obs[1])
    ]
    end_times = [times[0] for _, times in runs[1:]] + [None]
    expected = [
        ("k", n + 1, value, times[0], end_times[n], len(times))
        for n, (value, times) in enumerate(runs)
    ]
    df = create_df_from_tuples(
        wide_spark,
        [("k", *obs) for obs in observations],
        "k string, at timestamp, v string",
    )
    assert records(timeline.build_scd2_history(df, ["k"], "at", "v")) == expected


def test_as_of_join_includes_exact_timestamp_matches(wide_spark):
    changes = [
        ("k", january_timestamp(2, 6), "first"),
        ("k", january_timestamp(2, 9), None),
        ("k", january_timestamp(5), "last"),
    ]
    timestamps = [
        january_timestamp(1),
        january_timestamp(2, 5),
        january_timestamp(2, 6),
        january_timestamp(2, 8),
        january_timestamp(4),
        january_timestamp(9),
    ]
    events = [(position, "k", ts) for position, ts in enumerate(timestamps)] + [
        (6, "other", january_timestamp(9))
    ]
    joined_df = timeline.as_of_join(
        create_df_from_tuples(wide_spark, events, "place int, k string, at timestamp"),
        create_df_from_tuples(
            wide_spark, changes, "k string, at timestamp, name string"
        ),
        ["k"],
        "at",
    )
    assert [row[-1] for row in records(joined_df)] == [
        None,
        None,
        "first",
        "first",
        None,
        "last",
        None,
    ]


def test_connected_components_of_long_chain_and_star(spark):
    chain = [(f"c{n:04}", f"c{n + 1:04}") for n in range(300)]
    star = [("s", f"s{n}") for n in range(300)]
    actual = records(
        graph.connected_components(
            create_df_from_tuples(
                spark, chain + star + [("x", "x")], "a string, b string"
            )
        )
    )
    assert len(actual) == 602
    assert len({component for _, component in actual}) == 2
    assert all(node[0] == component[0] for node, component in actual)


@pytest.fixture(params=["broadcast", "sharded"])
def network(request, spark, monkeypatch, draw):
    """Return a weighted graph with a hub node, as an edge DataFrame and an adjacency map."""
    if request.param == "sharded":
        monkeypatch.setattr(graph, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(graph, "EDGES_PER_SHARD", 4)
    nodes = [f"n{i:02}" for i in range(30)]
    edges = [
        (a, b, draw.randint(1, 4))
        for a, b in combinations(nodes, 2)
        if a == "n00" or draw.random() < 0.08
    ]
    neighbours = defaultdict(dict)
    for a, b, weight in edges:
        neighbours[a][b] = neighbours[b][a] = weight
    return (
        create_df_from_tuples(spark, edges, "a string, b string, weight long"),
        neighbours,
    )


def test_page_rank(network):
    edges_df, neighbours = network
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(6):
        outflow = {
            node: score / sum(neighbours[node].values())
            for node, score in scores.items()
        }
        inflow = {
            node: sum(outflow[n] * weight for n, weight in weights.items())
            for node, weights in neighbours.items()
        }
        scores = {
            node: 0.15 / len(neighbours) + 0.85 * flow for node, flow in inflow.items()
        }
    assert dict(
        records(graph.page_rank(edges_df, 6).select("node", "score"))
    ) == pytest.approx(scores)


def test_label_propagation(network):
    edges_df, neighbours = network
    labels = {node: node for node in neighbours}

    def select_label(node: str) -> str:
        votes = Counter({labels[node]: max(neighbours[node].values())})
        for neighbour, weight in neighbours[node].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    for _ in range(3):
        labels = {node: select_label(node) for node in labels}
    assert dict(records(graph.propagate_labels(edges_df, 3))) == labels


def test_frequent_pairs_with_baskets_exceeding_block_size(
    wide_spark, monkeypatch, draw
):
    monkeypatch.setattr(cooccurrence, "BLOCK_ITEMS", 4)
    baskets = [
        draw.sample(range(40), draw.choice([0, 1, 4, 5, 8, 21])) for _ in range(25)
    ] + [[1, 2, 3]] * 12
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = cooccurrence.frequent_pairs(
        create_df_from_tuples(
            wide_spark, enumerate(baskets), "id int, items array<int>"
        ),
        3,
    )
    assert records(
        result_df.select(
            "first", "second", "support", "first_support", "second_support"
        )
    ) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 3
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_finds_every_pair_once(wide_spark, monkeypatch, draw, threshold):
    monkeypatch.setattr(similarity, "SHARD_ROWS", 5)
    common_tags = [f"tag{i}" for i in range(14)]
    sets = [
        ["hot", *draw.sample(common_tags, draw.randint(0, 9)), *[f"own{n}"] * (n % 2)]
        for n in range(120)
    ]
    sets += [["x", "y", "hot"], ["hot", "y", "x"]] * 12 + [[], [], ["solo"], ["solo"]]
    overlaps = [
        (a, b, len({*x} & {*y}), len({*x, *y}))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    ]
    expected = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in overlaps
        if overlap and overlap / union >= threshold
    ]
    df = create_df_from_tuples(
        wide_spark, enumerate(sets), "id int, items array<string>"
    )
    assert records(similarity.find_similar_sets(df, threshold)) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_splits_hot_key_without_session_skew_handling(wide_spark, how):
    df = wide_spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 1 THEN id END AS key"
    )
    lookup_df = df.groupBy("key").count().where("key < 500")
    joined_df = joins.join_splitting_hot_keys(
        df, lookup_df, ["key"], "count", ["id"], how, rows_per_shard=10
    )
    assert records(joined_df) == records(df.join(lookup_df, "key", how))
    assert (
        len(
            {
                partition_id
                for key, partition_id in joined_df.select(
                    "key", spark_partition_id()
                ).collect()
                if key == 0
            }
        )
        == 3
    )
