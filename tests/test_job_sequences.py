"""Test load and repair jobs in random order against a row-by-row reference implementation."""

import random
from collections import Counter, namedtuple
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import write_dirty_inputs
from tests.comparison import assert_same_rows
from tillbook.plans.loading import repairs
from tillbook.plans.loading.production import closed_months, lay_out
from tillbook.plans.loading.warehouse import Warehouse
from tillbook.sources.schemas import DIMENSION_KEYS, SALE_COLUMNS

Sale = namedtuple("Sale", SALE_COLUMNS)


def month_of(row: Sale):
    return row.invoice_date_key and row.invoice_date_key.replace(day=1)


def get_months(rows) -> set:
    return set(map(month_of, rows)) - {None}


def has_all_keys(row: Sale) -> bool:
    return all(getattr(row, key) is not None for key in ("sale_key", *DIMENSION_KEYS))


def has_valid_keys(rows, other_rows) -> bool:
    """Check that rows is non-empty, with no null keys and sale keys unique across both inputs."""
    key_counts = Counter(row.sale_key for row in [*rows, *other_rows])
    return bool(rows) and all(
        has_all_keys(row) and key_counts[row.sale_key] == 1 for row in rows
    )


def load_months(source, held, count=None):
    for month in sorted(get_months(source) - get_months(held), reverse=True)[:count]:
        rows = [row for row in source if month_of(row) == month]
        held = held + rows if has_valid_keys(rows, held) else held
    return held


def merge(source, held):
    version_counts = Counter(row.sale_key for row in set(source))
    closed_month_rows = [row for row in source if month_of(row) in get_months(held)]
    valid_rows = [
        row
        for row in closed_month_rows
        if has_all_keys(row) and version_counts[row.sale_key] == 1
    ]
    return list({row.sale_key: row for row in held + valid_rows}.values())


def restate(source, held):
    restated_rows = held
    for month in get_months(held):
        rows = [row for row in source if month_of(row) == month]
        if has_valid_keys(
            rows, [row for row in source + held if month_of(row) != month]
        ):
            restated_rows = [
                row for row in restated_rows if month_of(row) != month
            ] + rows
    return restated_rows


def make_warehouse_job(job):
    return lambda warehouse: job(warehouse.read_source(), warehouse.production)


JOBS = {
    "cycle": (Warehouse.run_cycle, lambda source, held: load_months(source, held, 1)),
    "backfill": (make_warehouse_job(repairs.backfill), load_months),
    "merge": (make_warehouse_job(repairs.merge_late_rows), merge),
    "restate": (make_warehouse_job(repairs.restate_months), restate),
    "lay out": (
        lambda warehouse: lay_out(warehouse.production),
        lambda source, held: held,
    ),
}


@pytest.mark.parametrize("seed", [6, 7])
def test_jobs_in_random_order_match_reference(spark, tmp_path, seed):
    data_dir = write_dirty_inputs(tmp_path, seed)
    source_rows, expected_rows = (
        [
            Sale(**row)
            for row in pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        ]
        for name in ("source_sale", "prod_sale")
    )
    warehouse = Warehouse.trial(spark, data_dir)
    for name in random.Random(seed).sample([*JOBS, "cycle", "merge"], len(JOBS) + 2):
        run_job, run_reference = JOBS[name]
        run_job(warehouse)
        expected_rows = run_reference(source_rows, expected_rows)
        assert_same_rows(warehouse.production.read().collect(), expected_rows)
        assert closed_months(warehouse.production.snapshot()) == sorted(
            get_months(expected_rows)
        )
