"""Tests for the generic operators against brute force, with small blocks to exercise boundaries."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tests.builders import create_dataframe, raw_rows, reading, rows_of
from wattledger.analytics.history import reading_revisions
from wattledger.operators import keyed, sequences
from wattledger.operators.chains import traverse_chains
from wattledger.operators.components import find_connected_components
from wattledger.operators.joins import adaptive_salted_join
from wattledger.operators.neighbours import find_nearest_neighbours
from wattledger.operators.outliers import compute_sigma_clipped_means
from wattledger.operators.ranking import with_rank_counts
from wattledger.operators.readings import parse_valid_readings


@pytest.fixture
def random():
    return Random(7)


def test_insert_update_replace_and_merge(spark):
    target_rows = [(1, 5, 1), (2, 7, 2), (4, None, 3)]
    target_df = create_dataframe(
        spark, "day int, peak double, offpeak double", target_rows
    )
    source_df = create_dataframe(
        spark, "day int, offpeak double", [(2, 20), (3, 30), (4, 40)]
    )
    defaults = {"peak": 0.0}
    updated_df = keyed.update_rows(target_df, source_df, ["day"])
    assert rows_of(updated_df) == [(1, 5, 1), (2, 7, 20), (4, None, 40)]
    inserted_df = keyed.insert_rows(target_df, source_df, defaults)
    assert rows_of(inserted_df.where("day = 2")) == [(2, 0, 20), (2, 7, 2)]
    replaced_df = keyed.replace_rows(target_df, source_df, ["day"], defaults)
    assert rows_of(replaced_df) == [(1, 5, 1), (2, 0, 20), (3, 0, 30), (4, 0, 40)]
    assert rows_of(keyed.merge_rows(target_df, source_df, ["day"], defaults)) == [
        (1, 5, 1, "kept"),
        (2, 7, 20, "updated"),
        (3, 0, 30, "inserted"),
        (4, None, 40, "updated"),
    ]


def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    key_expr = "case id % 3 when 0 then 0 when 1 then id end as key"
    skewed_df = session.range(9000).selectExpr("id", key_expr)
    joined_df = adaptive_salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", "left", "count", "id"
    )
    assert rows_of(joined_df, "id", "count") == [
        (n, [3000, 1, None][n % 3]) for n in range(9000)
    ]
    partition_sizes = Counter(
        partition
        for partition, _ in rows_of(joined_df.select(spark_partition_id(), "count"))
    )
    assert max(partition_sizes.values()) < 900


def test_ranges_expand_across_chunks(spark):
    ranges_df = create_dataframe(spark, "first bigint, last bigint", [(-4, 5), (9, 9)])
    expanded_df = sequences.expand_range(
        ranges_df, "n", col("first"), col("last"), chunk=3
    )
    assert [n for (n,) in rows_of(expanded_df, "n")] == [*range(-4, 6), 9]


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_trailing_windows_include_rows_from_earlier_blocks(spark, random, width):
    rows = sorted(
        (key, position)
        for key in (1, 2)
        for position in random.sample(range(-40, 40), 40)
    )
    result_df = sequences.with_trailing_window(
        create_dataframe(spark, "key int, at int", rows),
        ["key"],
        col("at"),
        6,
        lambda window: {"recent": count("*").over(window.rangeBetween(-6, 0))},
        width,
    )
    assert rows_of(result_df) == [
        (key, position, sum((key, position - lag) in rows for lag in range(7)))
        for key, position in rows
    ]


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_consecutive_runs_are_merged_across_blocks(spark, random, width):
    positions = [position for position in range(-150, 150) if random.random() < 0.95]
    rows = [(1, position, int(random.random() < 0.8)) for position in positions]
    runs = [
        [row for _, row in group]
        for _, group in groupby(
            enumerate(rows), lambda item: (item[1][1] - item[0], item[1][2])
        )
    ]
    result_df = sequences.find_consecutive_runs(
        create_dataframe(spark, "key int, at int, value int", rows),
        ["key"],
        "at",
        min_length=3,
        same=["value"],
        block_width=width,
    )
    expected = [(run[0][1], run[-1][1]) for run in runs if len(run) >= 3]
    assert rows_of(result_df, "first", "last") == expected


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_gaps_between_nested_intervals(spark, random, width):
    starts = random.sample(range(-200, 200), 70)
    rows = [(1, start, start + random.choice([1, 1, 2, 3, 25])) for start in starts]
    covered = sorted(
        {position for _, start, end in rows for position in range(start, end)}
    )
    intervals_df = create_dataframe(spark, "key int, start int, end int", rows)
    result_df = sequences.find_interval_gaps(intervals_df, ["key"], width)
    assert rows_of(result_df) == [
        (1, a + 1, b) for a, b in zip(covered, covered[1:]) if b > a + 1
    ]


def test_rank_counts_with_many_ties(spark, random):
    value_ranges = [(5, 5), (-9, 9), (5, 5.001)]
    values = [random.uniform(*bounds) for bounds in value_ranges * 100]
    values_df = create_dataframe(
        spark, "key int, value double", [(1, value) for value in values]
    )
    ranked_df = with_rank_counts(values_df, ["key"], "value")
    assert rows_of(ranked_df, "value", "rows_below", "rows_above", "group_rows") == [
        (
            value,
            sum(other < value for other in values),
            sum(other > value for other in values),
            300,
        )
        for value in sorted(values)
    ]


@pytest.mark.parametrize("in_row_limit", [2, 4096])
def test_sigma_clipping_removes_outliers_iteratively(spark, in_row_limit):
    values = {1: [9.0, 11.0] * 20 + [30.0, 1e3, -1e5], 2: [0.1] * 7, 3: [5.0]}
    values_df = create_dataframe(
        spark, "key int, kwh double", [(n, kwh) for n in values for kwh in values[n]]
    )
    assert rows_of(
        compute_sigma_clipped_means(values_df, "key", "kwh", 3.0, in_row_limit)
    ) == [
        (1, 10, 40, 3, 3),
        (2, pytest.approx(0.1), 7, 0, 0),
        (3, 5, 1, 0, 0),
    ]


@pytest.mark.parametrize("in_row_limit", [3, 512])
def test_chain_traversal_stops_at_end_or_cycle_and_skips_unreachable_nodes(
    spark, in_row_limit
):
    links = [("long", n, n + 1) for n in range(20)] + [("long", 50, 3)]
    links += [("loop", n, n + 1) for n in range(6)] + [("loop", 6, 2), ("self", 0, 0)]
    start_nodes = [(key, 0) for key in ("long", "loop", "self", "alone")]
    visited_df = traverse_chains(
        create_dataframe(spark, "key string, node int", start_nodes),
        create_dataframe(spark, "key string, node int, next int", links),
        ["key"],
        in_row_limit,
    )
    lengths = {"alone": 1, "long": 21, "loop": 7, "self": 1}
    assert rows_of(visited_df) == [
        (key, n) for key, length in lengths.items() for n in range(length)
    ]


def test_connected_components_of_long_path_and_star_graphs(spark, random):
    path = random.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(300, leaf) for leaf in range(200, 260)],
        (400, 400),
    ]
    result_df = find_connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges), "a", "b"
    )
    star_nodes = [*range(201, 260), 300]
    assert rows_of(result_df) == [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in star_nodes
    ]


@pytest.mark.parametrize("crowded_from", [2, 400, 401])
def test_revisions_of_reading_with_many_versions(spark, random, crowded_from):
    values = [random.choice([1.0, 1.0, 1.0, 2.0]) for _ in range(400)]
    versions = [reading(kwh, "2022-01-01T00:00:00Z") for kwh in values]
    raw_df = create_dataframe(spark, "raw_readings", raw_rows(versions))
    adjacent_pairs = enumerate(zip(values, values[1:]), 2)
    changes = [(n, old, new) for n, (old, new) in adjacent_pairs if old != new]
    result_df = reading_revisions(parse_valid_readings(raw_df), crowded_from)
    assert rows_of(result_df, "reading_id", "old_kwh", "new_kwh", "revision_no") == [
        (*change, revision_no) for revision_no, change in enumerate(changes, 1)
    ]


def test_nearest_neighbours_with_many_duplicate_points(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 16))
    vectors[:1000] = vectors[0]
    vectors[-1] *= 1000
    points_df = create_dataframe(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    result_pdf = (
        find_nearest_neighbours(points_df, 5)
        .toPandas()
        .sort_values(["id", "neighbour_no"])
    )

    distances = np.stack(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    assert list(result_pdf["neighbour_no"]) == [1, 2, 3, 4, 5] * 3000
    assert not result_pdf.duplicated(["id", "neighbour_id"]).any()
    np.testing.assert_allclose(
        result_pdf["distance"], distances[result_pdf["id"], result_pdf["neighbour_id"]]
    )
    assert (
        np.mean(result_pdf["distance"] <= 1.25 * np.sort(distances)[:, :5].ravel())
        > 0.98
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_nearest_neighbours_returns_all_pairs_for_fewer_than_k_points(spark, size):
    points_df = create_dataframe(
        spark, "id bigint, vector array<double>", [(n, [float(n)]) for n in range(size)]
    )
    assert rows_of(
        find_nearest_neighbours(points_df, 5), "id", "neighbour_id", "distance"
    ) == [(a, b, abs(a - b)) for a in range(size) for b in range(size) if a != b]
