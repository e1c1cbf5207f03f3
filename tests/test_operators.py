"""Test the generic operators against brute-force implementations on small, skewed datasets."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gridlens.operators import columns
from gridlens.operators.clusters import k_means
from gridlens.operators.medians import with_median_and_mad
from gridlens.operators.neighbours import find_nearest_earlier_neighbours
from gridlens.operators.repeats import flag_duplicates
from gridlens.operators.rolling import with_trailing_sums
from gridlens.operators.runs import find_equal_value_runs, merge_spans
from tests.builders import at, make_df, collect_rows, collect_sorted_rows

START = at("2026-01-01")
POINT_SCHEMA = "owner bigint, epoch int, vector array<double>"


def test_flatten_structs_normalises_names_and_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT named_struct('Grid Zone', 'A', 'a.b', named_struct('Tags', array(1, 2))) AS Meta"
    )
    assert columns.flatten_structs(nested_df).first().asDict() == {
        "meta_grid_zone": "A",
        "meta_a_b_tags": [1, 2],
    }


def test_rename_columns_rejects_name_collisions(spark):
    df = spark.range(1).select(
        lit(1).alias(' "Wind Speed" '), lit(2).alias("wind_speed")
    )
    with pytest.raises(ValueError, match="wind_speed"):
        columns.rename_columns(df, columns.clean_csv_header)


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="missing columns: a, b"):
        columns.require_columns(spark.range(1), ["a", "id", "b"])


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    union_df = columns.union_by_name(
        [
            make_df(spark, "a int, b int", (1, 2), (1, 2)),
            make_df(spark, "c int, a int", (3, 4)),
        ]
    )
    assert collect_sorted_rows(union_df) == [(1, 2, None), (1, 2, None), (4, None, 3)]


@pytest.mark.parametrize("min_length", [1, 2, 4])
def test_equal_value_runs_are_merged_across_days(spark, min_length):
    rng = random.Random(3)
    points = [
        (key, START + timedelta(hours=hour), float(rng.random() < bias))
        for key, density, bias in (
            (1, 0.9, 0.5),
            (2, 0.1, 0.8),
            (3, 0.03, 0.5),
            (4, 0.3, 1.0),
        )
        for hour in range(900)
        if rng.random() < density
    ]
    expected = []
    for key, series in groupby(points, lambda point: point[0]):
        runs = [list(run) for _, run in groupby(series, lambda point: point[2])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], run[-1][1], next_ts, len(run), run[0][2])
            for run, next_ts in zip(runs, next_starts)
        ]

    runs_df = find_equal_value_runs(
        make_df(spark, "key int, ts timestamp, value double", *points),
        ["key"],
        "value",
        min_length,
    )
    assert collect_sorted_rows(runs_df) == [
        run for run in expected if run[4] >= min_length
    ]


def test_merges_spans_that_are_nested_duplicated_or_exactly_max_gap_apart(spark):
    def make_span(start: int, end: int, row_count: int = 1) -> tuple:
        return (
            1,
            START + timedelta(minutes=start),
            START + timedelta(minutes=end),
            row_count,
        )

    spans = [
        make_span(0, 100),
        make_span(5, 6),
        make_span(50, 51),
        make_span(110, 110),
        make_span(121, 122),
        make_span(121, 122),
    ]
    df = make_df(spark, "key int, first timestamp, last timestamp, rows bigint", *spans)
    merged_df = merge_spans(df, ["key"], "first", "last", timedelta(minutes=10))
    assert collect_sorted_rows(merged_df) == [
        make_span(0, 110, 4),
        make_span(121, 122, 2),
    ]


def test_flag_duplicates_flags_all_but_one_row_per_key_regardless_of_partitioning(
    spark,
):
    rows = (
        [(1, "same")] * 300
        + [(1, "other"), (None, "a"), (None, "b")]
        + [(key, "x") for key in range(2, 50)]
    )
    df = make_df(spark, "key int, note string", *rows)
    flagged_rows = collect_sorted_rows(flag_duplicates(df.repartition(7), ["key"]))
    assert Counter(row[:2] for row in flagged_rows) == Counter(rows)
    assert Counter(
        key for key, _, is_duplicate in flagged_rows if not is_duplicate
    ) == Counter({key for key, _ in rows})
    assert collect_sorted_rows(flag_duplicates(df.coalesce(1), ["key"])) == flagged_rows


def test_trailing_sums_are_range_based_and_recover_precision_after_outlier(spark):
    rng = random.Random(5)
    values = {
        number: float(rng.randint(-9, 9))
        for number in range(-30, 90)
        if rng.random() < 0.6
    } | {3: 2.0**200}
    df = make_df(
        spark,
        "key int, number bigint, value double",
        *[(1, *item) for item in values.items()],
    )
    sums_df = with_trailing_sums(df, ["key"], "number", 7, {"total": col("value")})
    assert dict(collect_rows(sums_df, "number", "total")) == {
        number: sum(values.get(number - lag, 0) for lag in range(7))
        for number in values
    }


@pytest.mark.parametrize("in_task_rows", [0, 40, 10_000])
def test_medians_are_exact_for_small_and_large_groups(spark, in_task_rows):
    rng = random.Random(7)
    groups = {
        size: [rng.gauss(0, 100) for _ in range(size)]
        for size in (1, 2, 3, 40, 41, 3000, 3001)
    }
    groups[-1] = [5.0] * 700 + [rng.random() for _ in range(300)]
    groups[-2] = [-1.0, 1e12] * 250
    df = make_df(
        spark,
        "key int, value double",
        *[(key, value) for key in groups for value in groups[key]],
    )

    result_df = with_median_and_mad(df.repartition(5), ["key"], "value", in_task_rows)
    group_stats = collect_rows(result_df.groupBy("key", "median", "mad").count())
    assert len(group_stats) == len(groups)
    for key, median, mad, size in group_stats:
        assert (median, size) == (statistics.median(groups[key]), len(groups[key]))
        assert mad == statistics.median(abs(value - median) for value in groups[key])


@pytest.mark.parametrize(
    ("search", "slack", "share"),
    [
        ({"beam": 100}, 1 + 1e-9, 1.0),
        ({"leaf_size": 30}, 1.1, 0.97),
        ({"leaf_size": 20, "fanout": 12}, 1.1, 0.95),
    ],
    ids=["all cells", "one level", "two levels"],
)
def test_finds_k_earlier_neighbours_within_distance_tolerance(
    spark, search, slack, share
):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(1500, 6)) * [5, 4, 3, 1, 1, 1]
    vectors[rng.random(1500) < 1 / 3] = vectors[0]
    epochs = np.concatenate([[0, 0, 1, 2], rng.integers(3, 30, 1496)])
    points_df = make_df(
        spark, POINT_SCHEMA, *zip(range(1500), epochs.tolist(), vectors.tolist())
    )

    matches = defaultdict(list)
    for owner, *match in collect_sorted_rows(
        find_nearest_earlier_neighbours(points_df, 5, **search),
        "owner",
        "place",
        "match_owner",
        "distance",
    ):
        matches[owner].append(match)

    within_tolerance = []
    for owner, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        exact_top_k = np.sort(distances[epochs < epochs[owner]])[:5]
        ranks, neighbour_ids, actual_distances = (
            map(list, zip(*matches[owner])) if matches[owner] else ([], [], [])
        )
        assert ranks == list(range(1, len(exact_top_k) + 1)) and len(
            set(neighbour_ids)
        ) == len(exact_top_k)
        assert all(epochs[neighbour_ids] < epochs[owner])
        assert (
            actual_distances
            == sorted(actual_distances)
            == pytest.approx(distances[neighbour_ids])
        )
        within_tolerance += [
            distance <= slack * exact_top_k[-1] for distance in actual_distances
        ]
    assert np.mean(within_tolerance) >= share


def test_k_means_recovers_clusters_and_reports_distance_to_centroid(spark):
    rng = np.random.default_rng(13)
    true_labels = rng.choice(4, 3000, p=[0.7, 0.2, 0.08, 0.02])
    vectors = np.eye(4)[true_labels] * 10 + rng.normal(size=(3000, 4))
    df = make_df(spark, "id int, vector array<double>", *enumerate(vectors.tolist()))

    _, labels, distances = map(
        np.array, zip(*collect_sorted_rows(k_means(df, 4), "id", "cluster", "distance"))
    )
    assert len(set(zip(labels, true_labels))) == len(set(labels)) == 4
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(4)])
    assert distances == pytest.approx(
        np.linalg.norm(vectors - centroids[labels], axis=1)
    )


def test_k_means_assigns_rare_outliers_to_their_own_cluster(spark):
    true_labels = np.append(np.arange(20_000) % 3, [3] * 3)
    vectors = np.diag([10, 10, 10, 500])[true_labels] + np.random.default_rng(
        17
    ).normal(size=(len(true_labels), 4))
    clustered_df = k_means(
        make_df(spark, "vector array<double>", *zip(vectors.tolist())), 4
    )
    assert collect_sorted_rows(clustered_df.groupBy("cluster").count(), "count") == [
        (3,),
        (6666,),
        (6667,),
        (6667,),
    ]


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_k_means_caps_cluster_count_at_distinct_vector_count(spark, distinct):
    vectors = [([float(value), 1.0],) for value in range(distinct)]
    clustered_df = k_means(
        make_df(spark, "vector array<double>", *vectors, *vectors[:1] * 500), 4
    )
    assert set(collect_rows(clustered_df, "cluster", "distance")) == {
        (label, 0.0) for label in range(distinct)
    }
