"""Test generic operators against brute-force results, using small- and large-table query plans."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import to_money
from tillbook.functions.dates import in_months
from tillbook.functions.money import margin_pct
from tillbook.functions.text import parse_amount, parse_day
from tillbook.operators.forecast import harmonic_forecast
from tillbook.operators.hierarchy import build_ancestor_chains, find_subtree_nodes
from tillbook.operators.joins import lookup
from tillbook.operators.keysets import (
    flag_key_membership,
    build_key_bitmaps,
    combine_bitmaps,
)
from tillbook.operators.ranking import rank_within
from tillbook.operators.rows import create_literal_df, repeat_rows


def get_partition_sizes(df) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_margin_is_exact_at_rounding_boundaries(spark):
    rng = random.Random(0)
    cents = [(201, 20000), (-201, 20000), (201, -20000), (5, 0), (100499999, 10**10)]
    for _ in range(300):
        scale = rng.choice([1, 7, 10**13])
        half_steps = rng.randrange(-19999, 20000, 2)
        cents.append((scale * half_steps + rng.choice([-1, 0, 1]), scale * 20000))

    def compute_margin(profit: int, revenue: int) -> Decimal | None:
        if revenue == 0:
            return None
        exact_bps = Fraction(10000 * profit, revenue)
        return (
            Decimal(int(abs(exact_bps) + Fraction(1, 2)) * (1 if exact_bps > 0 else -1))
            / 100
        )

    amounts = [
        (Decimal(profit) / 100, Decimal(revenue) / 100) for profit, revenue in cents
    ]
    df = create_literal_df(
        spark, amounts, "Profit decimal(18,2), Revenue decimal(18,2)"
    )
    assert [row[0] for row in df.select(margin_pct()).collect()] == [
        compute_margin(*c) for c in cents
    ]


def test_amount_and_date_parsing_is_strict(spark):
    def parse_all(parser, *texts: str) -> list:
        text_df = create_literal_df(spark, zip(texts), "text string")
        return [row[0] for row in text_df.select(parser("text")).collect()]

    # The malformed values are synthetic test data.
    assert parse_all(parse_amount, " -0.5 ", "9" * 16) == [to_money(-0.5), 10**16 - 1]
    assert set(
        parse_all(parse_amount, "7\n", "+7", "7.", ".5", "1.234", "2e4", "9" * 17)
    ) == {None}
    assert parse_all(parse_day, " 2020-02-29") == [date(2020, 2, 29)]
    assert set(
        parse_all(parse_day, "2019-02-29", "2019-2-3", "2019-02-03\n", "0000-01-01")
    ) == {None}


def test_month_filter_matches_exactly_the_requested_months(spark):
    days = [date(2019, 11, 25) + timedelta(offset) for offset in range(200)]
    months = [date(2019, 12, 1), date(2020, 1, 1), date(2020, 2, 1), date(2020, 4, 1)]
    result_df = create_literal_df(spark, zip([*days, None]), "d date").filter(
        in_months("d", months)
    )
    assert [row.d for row in result_df.collect()] == [
        d for d in days if d.replace(day=1) in months
    ]


def test_ranks_match_brute_force_with_ties_nulls_and_extremes(either_plan):
    rng = random.Random(1)
    values = [
        None,
        0,
        0,
        0,
        "0.01",
        "-0.01",
        1000,
        "1000.01",
        -1000,
        "9" * 16,
        "9" * 16 + ".01",
    ]
    members = [
        (rng.choice(["a", "b", None]), member or None, to_money(rng.choice(values)))
        for member in range(900)
    ]
    df = create_literal_df(
        either_plan, members, "g string, member bigint, value decimal(18,2)"
    )
    ranked_rows = rank_within(df, ["g"], "member", "value", "rank").collect()
    assert len(ranked_rows) == len(members)
    for group, _, value, rank in ranked_rows:
        group_values = [
            other for g, _, other in members if g == group and other is not None
        ]
        assert rank == 1 + sum(value is None or other > value for other in group_values)


def test_lookup_distributes_skewed_key_across_partitions(at_scale):
    at_scale.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = at_scale.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END key"
    )
    lookup_df = at_scale.range(500).selectExpr("id AS key", "id + 1 AS label")
    joined_df = lookup(fact_df, lookup_df, "key", spread="id")
    joined_rows = joined_df.collect()
    assert sorted(row.id for row in joined_rows) == list(range(900))
    for row in joined_rows:
        assert row.label == (
            row.key + 1 if row.key is not None and row.key < 500 else None
        )
    assert max(get_partition_sizes(joined_df)) < 200


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_repeat_rows_distributes_copies_across_partitions(at_scale, adaptive):
    at_scale.conf.set("spark.sql.adaptive.enabled", adaptive)
    counts = {"none": 0, "one": 1, "many": 1003}
    df = create_literal_df(at_scale, counts.items(), "name string, n bigint")
    repeated_df = repeat_rows(df, "n", chunk=10)
    assert Counter(row.name for row in repeated_df.collect()) == {
        "one": 1,
        "many": 1003,
    }
    assert max(get_partition_sizes(repeated_df)) < 300


def test_bitmap_membership_is_exact_for_null_and_boundary_keys(either_plan):
    boundary_keys = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**40, 2**63 - 1]
    batch_keys = boundary_keys * 5
    stored_keys = [None, -64, -2, 0, 63, 65, 2**63 - 1]
    batch_df, stored_df = (
        create_literal_df(either_plan, zip(keys), "k bigint")
        for keys in (batch_keys, stored_keys)
    )
    absent_bitmaps = combine_bitmaps(
        build_key_bitmaps("k", Sent=batch_df, Held=stored_df), "Sent & ~Held"
    )
    flag_counts = Counter(
        map(
            tuple,
            flag_key_membership(batch_df, "k", absent_bitmaps, "absent").collect(),
        )
    )
    assert flag_counts == Counter((key, key not in stored_keys) for key in batch_keys)


def test_hierarchy_operators_match_naive_traversal(either_plan):
    rng = random.Random(2)
    parents = {node: rng.choice([None, node, 999, *range(150)]) for node in range(150)}
    parents |= {node: node - 1 for node in range(200, 270)} | {199: None}
    parents |= {node: 300 + (node + 1) % 20 for node in range(300, 320)}
    subtree_roots = {5, 205, 310}

    def walk_ancestors(node: int) -> tuple[list[int], str]:
        chain = [node]
        while (parent := parents[chain[-1]]) not in (None, chain[-1]):
            if parent not in parents or parent in chain:
                return chain, "CYCLE" if parent in chain else "ORPHAN"
            chain.append(parent)
        return chain, "OK"

    node_rows = [
        (node, parent, node in subtree_roots) for node, parent in parents.items()
    ]
    nodes_df = create_literal_df(
        either_plan, node_rows, "Node bigint, Parent bigint, Marked boolean"
    )
    chains = sorted(build_ancestor_chains(nodes_df).collect())
    assert chains == [(node, *walk_ancestors(node)) for node in sorted(parents)]
    subtree_nodes = sorted(row.Node for row in find_subtree_nodes(nodes_df).collect())
    assert subtree_nodes == [
        node
        for node in sorted(parents)
        if subtree_roots.intersection(walk_ancestors(node)[0])
    ]


def test_harmonic_forecast_matches_numpy_least_squares(spark):
    periods = np.arange(24000, 24036)
    angles = 2 * np.pi * periods / 12
    design = np.column_stack(
        [np.ones(36), periods - 24000, np.sin(angles), np.cos(angles)]
    )
    values = design @ [500, 3, 80, -20] + np.random.default_rng(0).normal(0, 10, 36)
    train_idx = [*range(10), *range(12, 26)]
    rows = [("s", int(period), float(value)) for period, value in zip(periods, values)]
    series_df = create_literal_df(spark, rows, "name string, Period int, value double")
    forecast_df = harmonic_forecast(
        series_df, ["name"], "value", periods[train_idx].tolist()
    )
    actual = np.array(
        forecast_df.orderBy("Period").select("Forecast", "Lower", "Upper").collect()
    )

    coefficients, (rss,), *_ = np.linalg.lstsq(design[train_idx], values[train_idx])
    leverage = np.diag(
        design @ np.linalg.inv(design[train_idx].T @ design[train_idx]) @ design.T
    )
    t_critical_20_dof = 2.086
    half_width = t_critical_20_dof * np.sqrt(rss / 20 * (1 + leverage))
    assert actual[:, 0] == pytest.approx(design @ coefficients)
    assert actual[:, 2] - actual[:, 0] == pytest.approx(half_width, rel=1e-3)
    assert actual[:, 0] - actual[:, 1] == pytest.approx(half_width, rel=1e-3)
