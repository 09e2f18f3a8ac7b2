"""Compare operators with brute-force implementations on random data dense enough to produce ties and collisions."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farehouse.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
)
from farehouse.operators import graphs, intervals
from farehouse.operators.clipping import sigma_clip
from farehouse.operators.components import connected_components, cluster_by_proximity
from farehouse.operators.row_sets import flag_matching_rows
from farehouse.operators.running import exact_percentiles, running_total


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def frame(spark):
    return lambda rows, schema: spark.createDataFrame(
        pd.DataFrame(list(rows), dtype=object), schema
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return set(components.values())


def test_connected_components_on_chain_star_and_random_edges(frame, dice):
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1100)]
    edges += [tuple(dice.sample(range(2000, 2150), 2)) for _ in range(60)]
    actual = defaultdict(set)
    for node, component in connected_components(
        frame(edges, "a long, b long")
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize(("reach", "spread"), [(0, 6), (4, 45), (100_000, 900_000)])
def test_cluster_by_proximity(frame, dice, reach, spread):
    def sample_point():
        return dice.randint(-spread, spread), dice.randint(-spread, spread)

    points = [
        (point_id, dice.choice([1, None]), *sample_point()) for point_id in range(160)
    ]
    # Add pairs exactly at and just beyond the distance threshold, in every direction.
    offsets = [
        (dx, dy)
        for dx in (0, reach, reach + 1)
        for dy in (-reach - 1, -reach, 0, reach, reach + 1)
    ]
    for key, (dx, dy) in enumerate(offsets * 4, 2):
        x, y = sample_point()
        points += [(len(points), key, x, y), (len(points) + 1, key, x + dx, y + dy)]
    edges = [
        (a, b)
        for (a, key, x, y), (b, other_key, other_x, other_y) in combinations(points, 2)
        if key == other_key and max(abs(x - other_x), abs(y - other_y)) <= reach
    ]
    groups = [
        group
        for group in find_connected_components(range(len(points)), edges)
        if len(group) > 1
    ]
    actual = cluster_by_proximity(
        frame(points, "id long, colour int, x long, y long"), ["colour"], reach
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (point, min(group), len(group)) for group in groups for point in group
    )


def test_shortest_paths_prefer_fewer_hops_and_follow_long_chains(frame, dice):
    weights = {
        tuple(dice.sample(range(15), 2)): float(dice.randint(0, 3)) for _ in range(50)
    }
    weights.update({(n, n + 1): 0.5 for n in range(14, 34)})
    origins = (0, 3, 99)
    expected = {(origin, origin): (0.0, 0) for origin in origins}
    for _ in range(40):
        for (origin, node), (distance, hops) in list(expected.items()):
            for (source, target), weight in weights.items():
                if source == node:
                    cost = (distance + weight, hops + 1)
                    expected[origin, target] = min(
                        cost, expected.get((origin, target), cost)
                    )
    edges_df = frame(
        ((*edge, weight) for edge, weight in weights.items()),
        "source long, target long, weight double",
    )
    actual = graphs.shortest_paths(frame(zip(origins), "node long"), edges_df).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*endpoints, *cost) for endpoints, cost in expected.items()
    )


def test_stationary_scores_match_exact_stationary_distribution(frame, dice):
    n, damping = 9, 0.6
    edges = Counter((dice.randrange(6), dice.randrange(8)) for _ in range(60))
    adjacency = np.zeros((n, n))
    for edge, count in edges.items():
        adjacency[edge] = count
    transitions = np.array(
        [
            damping * row / row.sum() + (1 - damping) / n if row.any() else row + 1 / n
            for row in adjacency
        ]
    )
    expected = np.linalg.solve(transitions.T - np.eye(n) + 1, np.ones(n))
    edges_df = frame(
        ((*edge, count) for edge, count in edges.items()),
        "source long, target long, weight long",
    )
    actual = dict(
        graphs.stationary_scores(
            frame(zip(range(n)), "node long"), edges_df, damping
        ).collect()
    )
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-8)


@pytest.mark.parametrize("banded", [False, True])
def test_exact_percentiles_match_numpy(frame, dice, banded):
    groups = {
        "hot": [dice.randint(0, 40) / 4 for _ in range(500)],
        "pair": [1.0, 2.0],
        None: [-3.0],
    }
    df = frame(
        ((key, value) for key, values in groups.items() for value in values),
        "key string, value double",
    )
    percentiles = {f"p{percentile}": percentile for percentile in (0, 25, 50, 90, 100)}
    bucket = F.floor("value") if banded else None
    actual = exact_percentiles(
        df.groupBy("key", "value").count(), ["key"], "value", percentiles, bucket
    ).collect()
    assert {row.key: row[1:] for row in actual} == {
        key: pytest.approx(
            (len(values), *np.percentile(values, list(percentiles.values())))
        )
        for key, values in groups.items()
    }


def test_running_total_accumulates_across_buckets(spark):
    df = spark.range(300).selectExpr("id", "nullif(id % 2, 0) AS key")
    actual = running_total(
        df, ["key"], ["id"], F.lit(1), band=F.expr("id div 7")
    ).collect()
    assert sorted((row.id, row.running_total, row.group_total) for row in actual) == [
        (row_id, row_id // 2 + 1, 150) for row_id in range(300)
    ]


def test_sigma_clip_iterates_until_convergence(frame, dice):
    groups = {
        1: [round(dice.lognormvariate(2, 1)) for _ in range(400)],
        2: [5, 5, 5],
        None: [9],
    }

    def compute_clipped_stats(values):
        retained, iterations = values, 0
        while len(retained) > 1:
            mean, stddev = statistics.mean(retained), statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
            if inliers == retained:
                return (
                    len(values),
                    len(retained),
                    iterations,
                    min(retained),
                    max(retained),
                    mean,
                    stddev,
                )
            retained, iterations = inliers, iterations + 1
        return len(values), 1, iterations, retained[0], retained[0], retained[0], None

    df = frame(
        ((key, value) for key, values in groups.items() for value in values),
        "key long, value long",
    )
    actual = {row.key: row[1:] for row in sigma_clip(df, "key", "value").collect()}
    assert actual == {
        key: pytest.approx(compute_clipped_stats(values))
        for key, values in groups.items()
    }
    assert actual[1][2] > 1


@pytest.fixture
def spans(dice):
    """Return intervals whose endpoints often coincide or fall on the hour; some extend outside the four-day period."""
    starts = [
        dice.randint(-8, 2 * 96) * 15 * MICROS_PER_MINUTE
        + dice.choice([0, 0, 1, 7 * MICROS_PER_SECOND])
        for _ in range(300)
    ]
    return [
        (
            start,
            start
            + dice.choice(
                [1, 15 * MICROS_PER_MINUTE, MICROS_PER_HOUR, 5 * MICROS_PER_HOUR + 1]
            ),
        )
        for start in starts
    ] + [(-MICROS_PER_DAY, 9 * MICROS_PER_DAY)]


def test_hourly_overlap(frame, dice, spans):
    rows = [
        (dice.choice(["a", None]), start, end, dice.randint(0, 4))
        for start, end in spans
    ]
    expected = defaultdict(lambda: np.zeros(3))
    for key, start, end, weight in rows:
        for hour in range(96):
            if (
                overlap := min(end, (hour + 1) * MICROS_PER_HOUR)
                - max(start, hour * MICROS_PER_HOUR)
            ) > 0:
                expected[key, hour] += (1, overlap, overlap * weight)
    actual_df = intervals.hourly_overlap(
        frame(rows, "key string, start long, end long, weight long"),
        ["key"],
        4 * MICROS_PER_DAY,
    )
    assert {row[:2]: row[2:] for row in actual_df.collect()} == {
        key: tuple(sums) for key, sums in expected.items()
    }


def test_hourly_overlap_preserves_precision_for_short_interval_with_large_weight(frame):
    df = frame(
        [("a", 7, 8, 10**10 + 1)], "key string, start long, end long, weight long"
    )
    assert intervals.hourly_overlap(df, ["key"], MICROS_PER_DAY).collect() == [
        ("a", 0, 1, 1, 10**10 + 1)
    ]


def test_daily_peaks(frame, spans):
    def count_active(time):
        return sum(start <= time < end for start, end in spans)

    expected = []
    for midnight in range(0, 4 * MICROS_PER_DAY, MICROS_PER_DAY):
        peak_time = max(
            sorted(
                {
                    midnight,
                    *(
                        start
                        for start, _ in spans
                        if 0 <= start - midnight < MICROS_PER_DAY
                    ),
                }
            ),
            key=count_active,
        )
        expected.append(
            (midnight, count_active(midnight), count_active(peak_time), peak_time)
        )
    actual = intervals.daily_peaks(
        frame(spans, "start long, end long"), 4 * MICROS_PER_DAY
    ).collect()
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize(
    "step",
    [10 * MICROS_PER_MINUTE, MICROS_PER_MINUTE // 20],
    ids=["sparse", "within minutes"],
)
def test_time_to_next_event(frame, dice, step):
    events = [
        (dice.randint(1, 2), dice.randint(-100, 200) * step, dice.random() < 0.2)
        for _ in range(500)
    ]
    expected = []
    for (key, time), count in Counter(
        (key, time) for key, time, is_target in events if not is_target
    ).items():
        waits = [
            other_time - time
            for other_key, other_time, is_target in events
            if is_target
            and other_key == key
            and 0 < other_time - time <= MICROS_PER_HOUR
        ]
        expected.append((key, time, count, min(waits, default=None)))
    actual = intervals.time_to_next_event(
        frame(events, "key long, time long, awaited boolean"), ["key"], MICROS_PER_HOUR
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_flag_matching_rows_supports_full_int64_row_number_range(frame, dice):
    keys = [
        (name, number)
        for name in "ab"
        for number in (-(2**63), *range(-130, 130), 2**63 - 1)
    ]
    lookup_rows = [
        (*key, dice.choice([True, False, None])) for key in dice.choices(keys, k=500)
    ]
    key_schema = "source_file string, source_row_number long"
    actual_df = flag_matching_rows(
        frame(keys, key_schema),
        frame(lookup_rows, f"{key_schema}, sound boolean"),
        {"there": "true", "is_sound": "sound"},
    )
    lookup_keys = {row[:2] for row in lookup_rows}
    assert sorted(map(tuple, actual_df.collect())) == [
        (*key, key in lookup_keys, (*key, True) in lookup_rows) for key in keys
    ]
