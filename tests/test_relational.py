"""Test skew-resistant relational operators against brute-force results on their default and split code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import pytest

from payladder.relational.blocks import with_range_blocks
from payladder.relational.chains import find_reachable_links
from payladder.relational.components import connected_components
from payladder.relational.grouping import first_per_group, sort_rows
from payladder.relational.intervals import find_gaps, find_overlapping_pairs
from payladder.relational.joins import lookup_join
from payladder.relational.lists import ordered_string_agg
from payladder.relational.substrings import with_substring_matches
from payladder.relational.versions import build_scd2_history
from tests.building import count_rows, make_df, rows_of, settings
from tests.comparing import get_physical_plan


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that small test blocks are not merged into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def nulls_first_key(value):
    return value is not None, value


def test_lookup_join_splits_hot_key_when_joining_to_aggregate(spark):
    skewed_key_expr = "IF(id % 3 = 0, 0, nullif(id, 1)) AS key"
    df = spark.range(60_000, numPartitions=8).selectExpr(
        skewed_key_expr, "sha1(string(id)) AS payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        counts = Counter(joined_df.toArrow()["count"].to_pylist())

    assert counts == {20_000: 20_000, 1: 39_999, None: 1}
    assert "skew=true" in get_physical_plan(joined_df)


def test_first_per_group_reduces_groups_before_shuffle(spark):
    plan = get_physical_plan(
        first_per_group(
            spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], "id DESC"
        )
    )

    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.usefixtures("many_blocks")
def test_sort_and_range_blocks_spread_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(8_000, numPartitions=8).selectExpr(
        "id DIV 8000 AS key", "id DIV 9000 AS value"
    )

    partition_sizes = count_rows(
        sort_rows(duplicates_df, "key").selectExpr("spark_partition_id()")
    )
    block_sizes = count_rows(
        with_range_blocks(duplicates_df, ["key"], ["value"]), "block"
    )

    assert max(partition_sizes.values()) <= 3_000
    assert max(block_sizes.values()) <= 3_000


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize("max_group_rows", [1_000, 20])
def test_ordered_string_agg(spark, draw, max_group_rows):
    keys = ["hot"] * 200 + [None] * 60 + [str(draw.randrange(30)) for _ in range(200)]
    rows = [
        (key, draw.randrange(9), draw.choice(["a", "B", "é", "", None])) for key in keys
    ]
    rows += [("silent", 1, None)] * 30
    draw.shuffle(rows)

    expected = Counter()
    for key in {row[0] for row in rows}:
        ranks = [rank for row_key, rank, _ in rows if row_key == key]
        items = sorted(
            (-rank, item)
            for row_key, rank, item in rows
            if row_key == key and item is not None
        )
        expected[
            key,
            "; ".join(item for _, item in items) if items else None,
            sum(ranks),
            len(set(ranks)),
        ] += 1

    input_df = make_df(spark, "key STRING, rank INT, item STRING", rows)
    order = {"rank": "DESC", "item": "ASC"}
    result_df = ordered_string_agg(
        input_df,
        ["key"],
        order,
        "; ",
        sums=["rank"],
        distinct=["rank"],
        max_group_rows=max_group_rows,
    )
    assert count_rows(result_df) == expected


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize("max_group_rows", [1_000, 20])
def test_build_scd2_history(spark, draw, max_group_rows):
    keys = ["hot"] * 150 + [str(draw.randrange(20)) for _ in range(100)]
    rows = [
        (key, draw.randrange(50), seq, draw.choice(["a", "a", "a", "", None]))
        for seq, key in enumerate(keys)
    ]
    rows += [("steady", time, 0, "same" if time < 290 else None) for time in range(300)]

    expected = Counter()
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        runs = [
            (value, next(run)[1])
            for value, run in groupby(key_rows, lambda row: row[3])
        ]
        for version, ((value, start), (_, end)) in enumerate(
            pairwise([*runs, (None, None)]), start=1
        ):
            expected[key, version, value, start, end] += 1

    input_df = make_df(spark, "key STRING, time INT, seen INT, value STRING", rows)
    assert (
        count_rows(
            build_scd2_history(
                input_df, "key", ["value"], ["time", "seen"], max_group_rows
            )
        )
        == expected
    )


@pytest.mark.parametrize("max_inline", [1_000, 3])
def test_with_substring_matches(spark, draw, max_inline):
    def random_string(length_limit):
        return "".join(draw.choices("ab.é😀", k=draw.randrange(length_limit)))

    needles = list(
        enumerate(["", "ab", "ab", "the end", *(random_string(8) for _ in range(40))])
    )
    texts = [
        "",
        None,
        "ab",
        "ab",
        "x" * 5_000 + "the end",
        *(random_string(200) for _ in range(40)),
    ]

    matches_df = with_substring_matches(
        make_df(spark, "text STRING", [(text,) for text in texts]),
        "text",
        make_df(spark, "id INT, needle STRING", needles),
        max_inline,
    )

    assert Counter(
        (text, tuple(sorted(ids or ())))
        for text, ids in rows_of(matches_df, "text", "found.id")
    ) == Counter(
        (
            text,
            tuple(
                needle_id
                for needle_id, needle in needles
                if text is not None and needle in text
            ),
        )
        for text in texts
    )


def test_find_overlapping_pairs(spark, draw):
    bounds = [(0, 10), (10, 20), (0, 10), (2, 3), (-(10**13), 10**13), (-5, 1)]
    for _ in range(250):
        scale = 10 ** draw.randrange(1, 12)
        start = draw.randint(-scale, scale)
        bounds.append((start, start + draw.randint(1, scale)))
    intervals = [
        ("ab"[index > 200], f"s{index}", start, stop)
        for index, (start, stop) in enumerate(bounds)
    ]

    expected = Counter(
        (left[0], *sorted([left[1], right[1]]), overlap)
        for left, right in combinations(intervals, 2)
        if left[0] == right[0]
        and (overlap := min(left[3], right[3]) - max(left[2], right[2])) > 0
    )

    input_df = make_df(
        spark, "key STRING, id STRING, start BIGINT, stop BIGINT", intervals
    )
    assert count_rows(find_overlapping_pairs(input_df, "key")) == expected


def test_find_gaps(spark, draw):
    points = {
        "full": range(-70, 200),
        "one": [5],
        "edges": [-65, -64, -1, 0, 63, 65, 127, 128, 1_000],
    }
    points |= {
        f"random {size}": draw.choices(range(-150, 150), k=size)
        for size in (20, 200, 900)
    }

    expected = Counter(
        (key, low + 1, high - 1)
        for key, values in points.items()
        for low, high in pairwise(sorted(values))
        if high > low + 1
    )

    rows = [(key, point) for key, values in points.items() for point in (*values, None)]
    assert (
        count_rows(find_gaps(make_df(spark, "key STRING, point BIGINT", rows), "key"))
        == expected
    )


@pytest.mark.parametrize("max_in_row", [1_000, 4])
def test_find_reachable_links(spark, draw, max_in_row):
    chains = {
        "straight": dict(pairwise([None, *map(str, range(32)), None])),
        "headless": {"a": "b", "b": None},
    }
    for key in range(25):
        nodes = [None, *map(str, range(draw.randrange(12)))]
        chains[str(key)] = {node: draw.choice([*nodes, "gone"]) for node in nodes}

    expected = Counter()
    for key, chain in chains.items():
        node = None
        while node in chain and (key, node, chain[node]) not in expected:
            expected[key, node, chain[node]] += 1
            node = chain[node]

    links = [(key, *link) for key, chain in chains.items() for link in chain.items()]
    input_df = make_df(spark, "key STRING, node STRING, next_node STRING", links)
    assert count_rows(find_reachable_links(input_df, "key", max_in_row)) == expected


@pytest.mark.parametrize("max_in_row", [1_000, 0])
def test_connected_components(spark, draw, max_in_row):
    edges = [(f"path{n:03}", f"path{n + 1:03}") for n in range(60)] + [
        ("hub", f"spoke{n}") for n in range(60)
    ]
    edges += [(str(draw.randrange(90)), str(draw.randrange(90))) for _ in range(50)] + [
        ("alone", "alone")
    ]

    expected = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        component = frozenset(expected.get(a, {a}) | expected.get(b, {b}))
        expected.update(dict.fromkeys(component, component))

    actual = defaultdict(list)
    for node, component_id in rows_of(
        connected_components(make_df(spark, "a STRING, b STRING", edges), max_in_row)
    ):
        actual[component_id].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
