"""Compare the generic operators with brute-force results on random rows with one hot key."""

import random
import statistics
from collections import Counter
from functools import partial
from itertools import groupby, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, isnull, lag, last, lead, row_number, when

from milepost.operators import bloom
from milepost.operators.components import with_component
from milepost.operators.joins import lookup_join
from milepost.operators.quantiles import exact_median
from milepost.operators.sampling import stratified_sample
from milepost.operators.sequences import BlockedWindow, as_of_join, nearest_join
from tests import builders
from tests.comparison import collect_sorted_rows

EVENT_SCHEMA = "id INT, key STRING, at TIMESTAMP, value INT"


def reference_window():
    return Window.partitionBy("key").orderBy("at", "id")


def generate_events(seed, count=400):
    """Generate random events in timestamp order, with many tied timestamps."""
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    minutes = sorted(rng.randrange(200) for _ in range(count))
    return [
        (
            event_id,
            rng.choice(keys),
            builders.at(minutes=minute),
            rng.choice([1, 1, 1, 1, 2, None]),
        )
        for event_id, minute in enumerate(minutes)
    ]


def filter_by_key(events, key):
    return [event for event in events if event[1] == key]


def to_naive_datetime(timestamp):
    return timestamp and timestamp.replace(tzinfo=None)


@pytest.fixture(scope="module")
def events(spark):
    return builders.make_df(spark, EVENT_SCHEMA, generate_events(0))


@pytest.fixture(params=["over_time", "balanced"])
def window(request, events):
    if request.param == "balanced":
        return BlockedWindow.balanced(events, ["key"], "at", "id")
    return BlockedWindow.over_time(["key"], "at", "id")


@pytest.mark.parametrize(
    ("method", "column", "plain"),
    [
        (BlockedWindow.lag, "value", lag),
        (BlockedWindow.lead, "value", lead),
        (BlockedWindow.running_sum, "id", F.sum),
        (
            BlockedWindow.running_last,
            "value",
            lambda column: last(column, ignorenulls=True),
        ),
    ],
)
def test_blocked_window_matches_native_window(events, window, method, column, plain):
    expected_df = events.withColumn("found", plain(column).over(reference_window()))
    assert collect_sorted_rows(
        method(window, events, "found", col(column))
    ) == collect_sorted_rows(expected_df)


def test_previous_and_next_non_null_values_match_native_window(events, window):
    sparse_df = events.withColumn("value", when(col("id") % 17 == 0, col("id")))
    following_window = reference_window().rowsBetween(0, Window.unboundedFollowing)
    fill_columns = {
        "earlier": last("value", ignorenulls=True).over(reference_window()),
        "later": first("value", ignorenulls=True).over(following_window),
    }
    expected_df = sparse_df.withColumns(fill_columns).where(isnull("value"))
    assert collect_sorted_rows(
        window.surroundings(sparse_df, "value", "earlier", "later")
    ) == collect_sorted_rows(expected_df)


def test_periods_match_native_window(events, window):
    changed = ~col("value").eqNullSafe(lag("value").over(reference_window()))
    changes_df = events.withColumn("changed", changed).where("changed").drop("changed")
    periods_df = changes_df.withColumn(
        "until", lead("id").over(reference_window())
    ).dropna(subset="value")
    expected_df = periods_df.withColumn("number", row_number().over(reference_window()))
    assert collect_sorted_rows(
        window.periods(events, "value", "id", "until", "number")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("limit", [0, 3, 1100])
def test_row_numbering_keeps_first_n_rows_per_key(spark, window, limit):
    events_df = builders.make_df(spark, EVENT_SCHEMA, generate_events(1, count=2000))
    expected_df = events_df.withColumn(
        "n", row_number().over(reference_window())
    ).where(col("n") <= (limit or 2000))
    assert collect_sorted_rows(
        window.number(events_df, "n", limit)
    ) == collect_sorted_rows(expected_df)


def test_runs_span_block_boundaries(events, window):
    expected = []
    for key in ("hot", "a", "b", None):
        for value, group in groupby(
            filter_by_key(generate_events(0), key), lambda event: event[3]
        ):
            timestamps = [to_naive_datetime(event[2]) for event in group]
            if len(timestamps) >= 3:
                expected.append(
                    (key, value, timestamps[0], timestamps[-1], len(timestamps))
                )
    assert Counter(
        collect_sorted_rows(window.runs(events, "value", "at", 3))
    ) == Counter(expected)


def test_as_of_and_nearest_joins_find_the_closest_events(spark, events):
    lookup_ids = {
        (key, event_time): event_id
        for event_id, key, event_time, _ in generate_events(2, count=25)
    }
    lookup_df = builders.make_df(
        spark,
        "key STRING, at TIMESTAMP, mark INT",
        [(*key_and_time, n) for key_and_time, n in lookup_ids.items()],
    )
    backward_matches, forward_matches = [], []
    for event_id, key, event_time, _ in generate_events(0):
        candidates = [
            (time, n)
            for (lookup_key, time), n in lookup_ids.items()
            if lookup_key == key
        ]
        backward_matches.append(
            (
                event_id,
                max((n for time, n in candidates if time <= event_time), default=None),
            )
        )
        forward_matches.append(
            (
                event_id,
                min((n for time, n in candidates if time >= event_time), default=None),
            )
        )

    def count_matches(join_fn):
        return Counter(
            collect_sorted_rows(
                join_fn(events, lookup_df, ["key"], "at", ["id"]).select("id", "mark")
            )
        )

    assert count_matches(as_of_join) == Counter(backward_matches)
    assert count_matches(partial(as_of_join, balanced=True)) == Counter(
        backward_matches
    )
    assert count_matches(nearest_join) == Counter(backward_matches + forward_matches)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, events, how):
    lookup_df = builders.make_df(
        spark, "key STRING, name STRING", [("hot", "x"), ("hot", "y"), (None, "z")]
    )
    actual_df = lookup_join(events, lookup_df, ["key"], how)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        events.join(lookup_df, "key", how).select(*actual_df.columns)
    )


def test_median_is_exact_regardless_of_bin_boundaries(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(-30, 30) for _ in range(size)]
        for size in [*range(1, 40), 999]
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    actual_df = exact_median(
        builders.make_df(spark, "key INT, value INT", rows), ["key"], "value", 7
    )
    assert dict(collect_sorted_rows(actual_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_stratified_sample_has_exact_size_and_is_deterministic_per_seed(spark):
    sizes = {"big": 20_001, "even": 100, "one": 1, None: 250}
    rows = [(stratum, n) for stratum, size in sizes.items() for n in range(size)]
    population_df = builders.make_df(spark, "stratum STRING, n INT", rows)

    def collect_sample(df, seed):
        return collect_sorted_rows(
            stratified_sample(df, ["stratum"], ["stratum", "n"], 0.07, seed)
        )

    sample = collect_sample(population_df, 0)
    expected_counts = {"big": 1401, "even": 7, "one": 1, None: 18}
    assert Counter(row[0] for row in sample) == expected_counts
    assert all(
        weight == sizes[stratum] / expected_counts[stratum]
        for stratum, _, weight in sample
    )
    assert statistics.mean(
        n for stratum, n, _ in sample if stratum == "big"
    ) == pytest.approx(10_000, rel=0.05)
    assert (
        collect_sample(population_df.repartition(5), 0)
        == sample
        != collect_sample(population_df, 1)
    )


def test_stratified_sample_rejects_invalid_fraction(events):
    with pytest.raises(ValueError, match="fraction"):
        stratified_sample(events, ["key"], ["id"], 0, seed=0)


@pytest.mark.parametrize("members", [0, 1, 127, 20_000])
def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, members):
    values_df = spark.range(members + 20_000).withColumn(
        "value", col("id").cast("string")
    )
    bloom_filter_df = bloom.build_bloom_filter(
        values_df.where(col("id") < members), "value"
    )
    assert (
        sum(16 + 8 * len(page.words) for page in bloom_filter_df.collect())
        <= 2.2 * members + 300
    )
    matched_df = bloom.probe_bloom_filter(
        values_df, "value", bloom_filter_df, "maybe"
    ).where("maybe")
    assert matched_df.where(col("id") < members).count() == members
    assert matched_df.count() - members <= 200


@pytest.mark.parametrize("batch_size", [2, 10_000])
def test_connected_components_handle_long_chains_and_hubs(spark, batch_size):
    rng = random.Random(5)
    nodes = rng.sample(range(-100, 100), 200)
    chain = nodes[:70]
    star = nodes[70:170]
    ring = nodes[170:190]
    isolated = nodes[190:]
    edges = [
        *zip(chain, chain[1:]),
        *product(star[:1], star),
        *zip(ring, ring[1:] + ring[:1]),
    ] * 2
    edges_df = builders.make_df(
        spark, "a BIGINT, b BIGINT", rng.sample(edges, len(edges))
    )
    with builders.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        actual_df = with_component(spark.range(-100, 100), "id", edges_df, "least")
    components = [chain, star, ring, *[[node] for node in isolated]]
    assert sorted(collect_sorted_rows(actual_df)) == sorted(
        (node, min(component)) for component in components for node in component
    )
