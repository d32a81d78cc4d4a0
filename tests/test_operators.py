"""Test the operators against brute-force Python, with thresholds low enough to exercise the large-data code paths."""

import itertools
import math
import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.balances import compute_running_balances
from fleetlake.operators.changes import with_change_type
from fleetlake.operators.components import (
    find_component_roots,
    link_by_shared_attribute,
)
from fleetlake.operators.edit_distance import (
    find_similar_pairs,
    find_similar_pairs_within,
)
from fleetlake.operators.joins import COPIES_PER_BLOCK, lookup_join, repeat_rows
from fleetlake.operators.keywords import with_keyword_hits
from fleetlake.operators.latest import first_by, latest_by
from fleetlake.operators.ranking import exact_percentiles, with_ranks
from fleetlake.operators.timelines import HOT_KEY_ROWS, as_of_join, state_runs
from fleetlake.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_by_key, collect_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def utc_from_seconds(epoch_seconds: int) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def similar_texts(rng: random.Random) -> list[tuple]:
    suffixes = ("".join(rng.choices("ABÇ 🚚", k=rng.randrange(6))) for _ in range(120))
    return sorted(
        {
            (rng.randrange(2), rng.choice(["", "OFICINA "]) + suffix)
            for suffix in suffixes
        }
    )


def test_latest_by_breaks_ties_and_keeps_null_keys(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, "z"),
            ("a", 2, None),
            ("a", 2, ""),
            ("b", 1, "x"),
            ("b", 2, None),
            (None, 1, "p"),
            (None, 1, "q"),
        ],
        "key string, time int, value string",
    )
    latest_df = latest_by(
        df.repartition(4), ["key"], ["time", "value"], first=F.min("time")
    )
    assert collect_by_key(latest_df, "key", "time", "value", "first") == {
        "a": (2, "", 1),
        "b": (2, None, 1),
        None: (1, "q", 1),
    }


def test_first_by_supports_mixed_sort_directions(spark):
    df = spark.createDataFrame(
        [(None, "b", 9), (None, "a", 1), (None, "a", 2)],
        "key string, name string, time int",
    )
    assert collect_rows(first_by(df, ["key"], [F.asc("name"), F.desc("time")])) == [
        (None, "a", 2)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(unusual_spark, how):
    fact_df = unusual_spark.createDataFrame(
        list(zip([1, 1, 2, 3, None, None], range(6))), "key int, fact int"
    )
    dim_df = unusual_spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "n")], "key long, name string"
    )
    assert_same_rows(
        collect_rows(lookup_join(fact_df, dim_df, "key", how)),
        collect_rows(fact_df.join(dim_df, "key", how)),
    )


def test_repeat_rows_distributes_copies_across_partitions(unusual_spark):
    copy_counts = {
        "one": 1,
        "block": COPIES_PER_BLOCK,
        "many": 30 * COPIES_PER_BLOCK + 1,
    }
    df = unusual_spark.createDataFrame(
        list(copy_counts.items()), "key string, copies long"
    )
    repeated_df = repeat_rows(df, "copies", spread_by="key").withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        collect_by_key(repeated_df.groupBy("key").count(), "key", "count")
        == copy_counts
    )
    assert (
        max(
            collect_by_key(
                repeated_df.groupBy("task").count(), "task", "count"
            ).values()
        )
        < 0.6 * copy_counts["many"]
    )


@pytest.mark.parametrize("inline_entries", [1000, 2], ids=["inlined", "joined"])
@pytest.mark.parametrize(
    "extra", [[], [("", "ANY")]], ids=["plain", "with an empty keyword"]
)
def test_keyword_hits_are_sorted_longest_first(spark, inline_entries, extra):
    entries = [
        ("AB", "Y"),
        ("AB", "X"),
        ("BA", "X"),
        ("ABA", "Z"),
        ("B", "A"),
        ('Ç".*', "Q"),
        *extra,
    ]
    texts = ["", "C", "ABAB", "BA", 'xÇ".*', "C" * 5000 + "AB"]
    texts_df = spark.createDataFrame(
        [(text,) for text in (*texts, None)], "text string"
    )
    keywords_df = spark.createDataFrame(entries, "keyword string, label string")
    ranked = sorted(entries, key=lambda entry: (-len(entry[0]), entry[1], entry[0]))
    expected = {
        text: [{"keyword": k, "label": label} for k, label in ranked if k in text]
        for text in texts
    }
    result_df = with_keyword_hits(texts_df, "text", keywords_df, inline_entries)
    assert collect_by_key(result_df, "text", "hits") == expected | {None: None}


def test_with_ranks_computes_global_and_partitioned_ranks(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["a", "b", None]), rng.randrange(5), rng.randrange(3))
        for n in range(80)
    ]
    df = spark.createDataFrame(rows, "id int, state string, wins int, losses int")
    ranked_df = with_ranks(
        df, [-F.col("wins"), F.col("losses")], {"overall": [], "within": ["state"]}
    )

    def rank(row: tuple, group: list[tuple]) -> int:
        return 1 + sum((-other[2], other[3]) < (-row[2], row[3]) for other in group)

    expected = {
        row[0]: (rank(row, rows), rank(row, [r for r in rows if r[1] == row[1]]))
        for row in rows
    }
    assert collect_by_key(ranked_df, "id", "overall", "within") == expected


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randrange(-5, 500) for _ in range(size))
        for size in (1, 2, 10, 100, 101)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    result_df = exact_percentiles(
        spark.createDataFrame(rows, "size int, value int"),
        ["size"],
        "value",
        percentiles,
    )
    assert collect_by_key(result_df, "size", *percentiles) == {
        size: tuple(
            values[math.ceil(percentile * size / 100) - 1]
            for percentile in percentiles.values()
        )
        for size, values in groups.items()
    }


def test_running_balances_fill_every_period_within_bounds(spark):
    deltas_df = spark.createDataFrame(
        [
            ("a", 0, 5),
            ("a", 3, -1),
            ("a", 3, -1),
            ("a", 9, 7),
            (None, 3, 1),
            ("b", None, 2),
            ("late", 5, 1),
        ],
        "key string, period int, stock int",
    )
    balances_df = compute_running_balances(
        deltas_df, "key", "period", ["stock"], F.lit(2), F.lit(4)
    )
    expected = [
        ("a", 2, 5),
        ("a", 3, 3),
        ("a", 4, 3),
        (None, 3, 1),
        (None, 4, 1),
        *(("b", p, 2) for p in (2, 3, 4)),
    ]
    assert_same_rows(collect_rows(balances_df), expected)


def test_change_detection_is_null_safe(spark):
    before_df = spark.createDataFrame(
        [(None, None), ("a", None), ("b", 1)], "key string, value int"
    )
    after_df = spark.createDataFrame(
        [(None, None), ("a", 1), ("b", 1), ("c", None)], before_df.schema
    )
    changes = collect_by_key(
        with_change_type(after_df, before_df, "key"), "key", "change"
    )
    assert changes == {
        None: "unchanged",
        "a": "updated",
        "b": "unchanged",
        "c": "inserted",
    }


def test_link_by_shared_attribute_ignores_placeholder_values(spark):
    rows = [
        ("b", "x"),
        ("a", "x"),
        ("a", "x"),
        ("c", "x"),
        ("d", "own"),
        ("d", None),
        ("e", None),
    ]
    rows += [(node, "placeholder") for node in "abcd"]
    edges_df = link_by_shared_attribute(
        spark.createDataFrame(rows, "node string, held string"),
        "node",
        "held",
        max_holders=3,
    )
    assert collect_by_key(edges_df, "child", "parent") == {"b": "a", "c": "a"}


@pytest.mark.parametrize(
    "edges_in_memory", [3, 10_000], ids=["many passes", "few passes"]
)
def test_connected_components_resolve_long_chains_hubs_and_cycles(
    unusual_spark, edges_in_memory
):
    rng = random.Random(0)
    nodes = [f"{'é' * (n % 2)}{n}" for n in rng.sample(range(400), 400)]
    chain = nodes[:150]
    hub = nodes[150:300]
    cycle = nodes[300:340]
    pairs = nodes[340:]
    components = [chain, hub, cycle, *zip(pairs[::2], pairs[1::2])]
    edges = [
        *itertools.pairwise(chain),
        *((max(hub), node) for node in hub if node != max(hub)),
    ]
    edges += [*itertools.pairwise([*cycle, cycle[0]]), *components[3:], *components[3:]]
    edges_df = unusual_spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "child string, parent string"
    )
    roots_df = find_component_roots(edges_df.repartition(3), edges_in_memory)
    assert_same_rows(
        collect_rows(roots_df),
        [
            (node, min(component))
            for component in components
            for node in component
            if node != min(component)
        ],
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(2, 1000), (2, 20), (2, 2), (1, 1), (0, 1)]
)
def test_find_similar_pairs_matches_brute_force(spark, max_distance, bucket_rows):
    rng = random.Random(max_distance)
    left = similar_texts(rng)
    right = similar_texts(rng)
    input_dfs = (
        materialize(spark.createDataFrame(rows, "block int, text string"))
        for rows in (left, right)
    )
    pairs = (
        (block, a, b, reference_edit_distance(a, b))
        for block, a in left
        for other_block, b in right
        if block == other_block
    )
    expected = [pair for pair in pairs if pair[-1] <= max_distance]
    assert_same_rows(
        collect_rows(find_similar_pairs(*input_dfs, max_distance, bucket_rows)),
        expected,
    )


@pytest.mark.parametrize("bucket_rows", [4, 1000], ids=["cut", "whole"])
def test_find_similar_pairs_within_returns_each_pair_once(spark, bucket_rows):
    texts = similar_texts(random.Random(0))
    result_df = find_similar_pairs_within(
        materialize(spark.createDataFrame(texts, "block int, text string")),
        2,
        bucket_rows,
    )
    pairs = itertools.combinations_with_replacement(texts, 2)
    expected = [
        (block, a, b, reference_edit_distance(a, b))
        for (block, a), (other_block, b) in pairs
        if block == other_block and reference_edit_distance(a, b) <= 2
    ]
    assert_same_rows(
        [
            (block, *sorted(pair), distance)
            for block, *pair, distance in collect_rows(result_df)
        ],
        expected,
    )


@pytest.mark.parametrize(
    "hot_rows",
    [HOT_KEY_ROWS, 50, 1],
    ids=["no hot key", "some hot keys", "all keys hot"],
)
def test_state_runs_match_with_and_without_hot_key_splitting(spark, hot_rows):
    rng = random.Random(0)
    key_profiles = {
        "restless": (300, 0.7),
        "calm": (300, 0.02),
        "steady": (100, 0),
        "short": (9, 0.5),
        "one": (1, 0),
    }
    rows, expected = [], []
    for key, (num_rows, change_probability) in key_profiles.items():
        state, history = None, []
        for second in sorted(rng.sample(range(1000), num_rows)):
            state = (
                rng.choice([None, "a", "b"])
                if rng.random() < change_probability
                else state
            )
            history.append((second, state))
        rows += [
            (key, utc_from_seconds(second), second, state) for second, state in history
        ]
        runs = [
            [second for second, _ in run]
            for _, run in itertools.groupby(history, lambda row: row[1])
        ]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], [None]]), start=1
        ):
            expected.append((key, run_number, run[0], run[-1], next_run[0]))
    df = materialize(
        spark.createDataFrame(
            rows, "key string, time timestamp, second int, state string"
        )
    )
    runs = state_runs(df, "key", "time", ["state"], hot_rows=hot_rows)
    result_df = runs.selectExpr(
        "key", "run", "first.second AS began", "last.second AS ended", "next.second"
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_state_runs_handle_too_many_hot_keys_to_list(spark):
    num_keys, second = 1200, F.col("id") % 4
    df = spark.range(4 * num_keys).select(
        F.floor(F.col("id") / 4).alias("key"),
        F.timestamp_seconds(second).alias("time"),
        (second < 2).alias("state"),
    )
    runs = state_runs(df, "key", "time", ["state"], hot_rows=2)
    assert collect_by_key(runs.groupBy("run").count(), "run", "count") == {
        1: num_keys,
        2: num_keys,
    }


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize(
    ("kind", "hot_rows"),
    [("timestamp", HOT_KEY_ROWS), ("timestamp", 50), ("date", HOT_KEY_ROWS)],
)
def test_as_of_join_matches_nearest_row_in_given_direction(
    spark, kind, hot_rows, forward
):
    rng = random.Random(0)
    keys = 8 * ["hot"] + ["cold", None]
    probes = [
        (n, rng.choice([*keys, "alone"]), rng.choice([None, *range(200)]))
        for n in range(300)
    ]
    history = {(rng.choice(keys), rng.randrange(20, 180)) for _ in range(25)}
    ticks_by_key = defaultdict(list)
    for key, tick in history:
        ticks_by_key[key].append(tick)

    def to_time(tick: int | None) -> date | None:
        if tick is None:
            return None
        return (
            utc_from_seconds(tick)
            if kind == "timestamp"
            else date(2025, 1, 1) + timedelta(tick)
        )

    def find_nearest_tick(key: str | None, tick: int | None) -> int | None:
        if key is None or tick is None:
            return None
        candidates = [
            other
            for other in ticks_by_key[key]
            if (other >= tick if forward else other <= tick)
        ]
        return min(candidates, key=lambda other: abs(other - tick), default=None)

    left_df = spark.createDataFrame(
        [(n, key, to_time(tick)) for n, key, tick in probes],
        f"id int, key string, asked {kind}",
    )
    right_df = spark.createDataFrame(
        [(key, to_time(n), n) for key, n in history],
        f"key string, since {kind}, tick int",
    )
    joined_df = as_of_join(
        materialize(left_df),
        materialize(right_df),
        "key",
        "asked",
        "since",
        forward,
        hot_rows=hot_rows,
    )
    assert collect_by_key(joined_df, "id", "tick") == {
        n: find_nearest_tick(key, tick) for n, key, tick in probes
    }
