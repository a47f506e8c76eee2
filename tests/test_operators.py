import random
from itertools import groupby

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tailgauge.operators.components import connected_components, contraction_steps
from tailgauge.operators.expectations import (
    Rule,
    violates_any,
    count_violations,
    apply_expectations,
    parse_rule_metrics,
)
from tailgauge.operators.joins import left_join_by_series, salted_left_join
from tailgauge.operators.latest import get_latest_records
from tailgauge.operators.ordered import (
    lead_scan,
    build_ordered_groups,
    lag_scan,
    running_count,
    running_sum,
)
from tests.building import make_df
from tests.comparing import assert_rows


def test_get_latest_records_keeps_entire_row_and_breaks_ties_by_code_point(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", 1, None),
        ("b", 1, "～"),
        ("b", 1, "\U0001f4b1"),
        ("b", 1, "z"),
    ]
    latest_df = get_latest_records(
        make_df(spark, rows, "key string, time int, text string"), ["key"], ["time"]
    )
    assert_rows(latest_df, [("a", 2, None), ("b", 1, "\U0001f4b1")])


def test_violations_are_counted_per_rule_and_only_drop_rules_remove_rows(spark):
    rules = [
        Rule("even", "n % 2 = 0", "warn"),
        Rule("small", "n < 4", "drop"),
        Rule("not_five", "n != 5", "fail"),
    ]
    df = make_df(spark, [(1,), (2,), (4,), (5,), (None,)], "n int")
    observation = Observation()
    assert sorted(
        row.n for row in apply_expectations(df, rules, observation).collect()
    ) == [1, 2]
    expected_counts = [
        ("even", "warn", 5, 3),
        ("small", "drop", 5, 3),
        ("not_five", "fail", 5, 2),
    ]
    assert (
        parse_rule_metrics(rules, observation.get)
        == count_violations(df, rules)
        == expected_counts
    )
    assert_rows(df.where(violates_any(rules, "fail")), [(5,), (None,)])


def test_ordered_scans_match_python_reference(spark, every_group_is_hot):
    rng = random.Random(3)
    rows = [
        (rng.choice("hhhhhhabcd"), time, time if rng.random() < 0.04 else None)
        for time in range(400)
    ]
    expected = []
    for key, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group_rows)
        marks = [mark for _, _, mark in group if mark is not None]
        for row_number, (_, time, mark) in enumerate(group, start=1):
            previous_mark = max(
                (other for other in marks if other < time), default=None
            )
            next_time = min(
                (other for _, other, _ in group if other > time), default=None
            )
            expected.append(
                (
                    key,
                    time,
                    mark,
                    row_number,
                    sum(row[1] for row in group[:row_number]),
                    previous_mark,
                    next_time,
                )
            )
    df = make_df(spark, rows, "key string, time int, mark int")
    scanned_groups = build_ordered_groups(df, ["key"], ["time"]).with_columns(
        place=running_count(),
        total=running_sum(F.col("time")),
        before=lag_scan(F.col("mark")),
        after=lead_scan(F.col("time")),
    )
    assert_rows(scanned_groups.rows(), expected)


def test_skewed_group_is_split_across_partitions(spark, every_group_is_hot):
    ranked_df = (
        build_ordered_groups(spark.range(2000), [], [F.desc("id")])
        .with_columns(place=running_count())
        .rows()
    )
    pdf = ranked_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert (pdf.place == 2000 - pdf.id).all()
    assert pdf.task.value_counts().max() < 500


def test_left_join_by_series_matches_standard_left_join(spark):
    rng = random.Random(5)
    keys = [(series, index) for series in "abc" for index in range(20)]
    left, right = (
        [(*key, rng.choice([None, 1, 2])) for key in rng.sample(keys, 35)]
        for _ in range(2)
    )
    joined_df = left_join_by_series(
        make_df(spark, left, "series string, place int, x int"),
        make_df(spark, right, "series string, place int, y int"),
        "series",
        "place",
    )
    right_by_key = {(series, index): y for series, index, y in right}
    assert_rows(
        joined_df,
        [
            (series, index, x, right_by_key.get((series, index)))
            for series, index, x in left
        ],
    )


def test_salted_join_preserves_rows_and_spreads_skewed_key_across_partitions(
    spark, every_group_is_hot
):
    skewed_rows = [
        ("hot" if number > 1 else ["cold", "unknown"][number], number)
        for number in range(2000)
    ]
    lookup = {"hot": "h", "cold": "c", "unused": "u"}
    joined_df = salted_left_join(
        make_df(spark, skewed_rows, "key string, number int"),
        make_df(spark, lookup.items(), "key string, value string"),
        "key",
        salt_by=["number"],
    )
    assert_rows(
        joined_df, [(key, number, lookup.get(key)) for key, number in skewed_rows]
    )
    assert (
        joined_df.select(F.spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
        < 200
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = [(n, n + 1) for n in range(99)]
    star = [(100, n) for n in range(101, 140)]
    edges_df = make_df(
        spark, [*chain, *star, (101, 100), (141, 141)], "a bigint, b bigint"
    )
    components_pdf = connected_components(
        spark.range(142).toDF("node"), edges_df
    ).toPandas()
    components = sorted(
        sorted(nodes) for _, nodes in components_pdf.groupby("component").node
    )
    assert components == [list(range(100)), list(range(100, 140)), [140], [141]]


def test_stars_centered_on_min_node_contract_in_one_step(spark):
    (merges_df,) = contraction_steps(
        spark.range(3000).selectExpr("id AS a", "id % 3 AS b")
    )
    assert_rows(merges_df, [(node, node % 3) for node in range(3000)])


def test_connected_components_without_edges(spark):
    components_df = connected_components(
        spark.range(2).toDF("node"), make_df(spark, [], "a bigint, b bigint")
    )
    assert_rows(components_df, [(0, 0), (1, 1)])
