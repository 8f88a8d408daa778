"""End-to-end CLI tests, from initial load to report refresh."""

from pathlib import Path

import pytest

from tests.builders import (
    add_parquet_file,
    parse_date,
    collect_sorted_keys,
    make_sale,
    write_inputs,
)
from tillbook.catalog import all_queries
from tillbook.cli import main
from tillbook.sources.inputs import Inputs, read_tier
from tillbook.sources.stored import StoredTable


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that resolves path options under tmp_path."""

    def run_command(command: str, *locations: str, **path_overrides: str) -> int:
        paths = {**dict(zip(locations, locations)), **path_overrides}
        return main(
            [
                *command.split(),
                *(f"--{option}={tmp_path / path}" for option, path in paths.items()),
            ]
        )

    return run_command


def test_every_query_is_listed_with_its_purpose(capsys):
    assert main(["list"]) == 0
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed) == list(all_queries())


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for query in all_queries().values():
        assert f"| `{query.name}` | {query.purpose} |" in text


def test_query_writes_results_to_output_dir(spark, run, tmp_path):
    write_inputs(tmp_path / "data", prod_sale=[make_sale(7, "2020-01-01")])
    assert run("query sales_base", "data", "output") == 0
    assert collect_sorted_keys(
        spark.read.parquet(str(tmp_path / "output")), "SaleKey"
    ) == [7]


def test_import_maps_columns_by_header_and_rejects_invalid_values(spark, run, tmp_path):
    export_path = tmp_path / "export"
    header = "Target Revenue,Note,Seller,TargetDate"
    command = "import revenue_target --rename Seller=salesperson_key"
    export_path.write_text(
        f'{header}\n12.50,"a ""b"", c",3,2020-01-15\n,,,2020-02-01\n'
    )
    assert run("import revenue_target", "export", "data") == 7
    assert run(command, "export", "data") == 0
    # The amount is intentionally invalid.
    export_path.write_text(f"{header}\nlots,,3,2020-01-15\n")
    with pytest.raises(Exception, match="not a valid target_revenue: lots"):
        run(command, "export", "data")
    imported = Inputs(spark, tmp_path / "data").table("revenue_target").collect()
    assert imported == [
        (3, parse_date("2020-01-15"), 12.5),
        (None, parse_date("2020-02-01"), None),
    ]


def test_incorrect_paths_fail_without_side_effects(spark, run, tmp_path):
    add_parquet_file(tmp_path / "sales", [make_sale(1, "2020-01-01")])
    add_parquet_file(tmp_path / "source", [make_sale(2, "2020-02-01")])
    assert run("adopt", "sales", "production") == 0
    assert run("stage", "source", "production", staging="production") == 7
    assert run("stage", "source", "production", staging="source") == 1
    assert run("cycle", "source", "staging", production="mistyped") == 1
    assert collect_sorted_keys(read_tier(spark, str(tmp_path / "production"))) == [1]
    assert not (tmp_path / "mistyped").exists()


def test_monthly_workflow_end_to_end(spark, run, tmp_path, capsys):
    tiers = ("source", "staging", "production")
    add_parquet_file(tmp_path / "source", [make_sale(1, "2020-01-01")])
    assert run("initial-load", "source", "production", "quarantine") == 0
    add_parquet_file(
        tmp_path / "source", [make_sale(2, "2020-02-01"), make_sale(3, "2020-01-09")]
    )
    assert (
        run("stage", *tiers) == run("promote", *tiers[1:]) == run("drain", *tiers) == 0
    )
    assert "SUCCESS: 2020-02; 1 + 1 = 2 rows" in capsys.readouterr().out
    assert run("merge-late", "source", "production") == 0

    add_parquet_file(
        tmp_path / "source", [make_sale(4, "2020-03-01"), make_sale(2, "2020-04-01")]
    )
    assert run("cycle", *tiers) == 4
    assert run("health", sales="source") == 3
    assert run("backfill", "source", "production") == 0
    assert run("lay-out", "production") == 0
    assert run("initial-load", "source", "production", "quarantine") == 1
    assert run("health", sales="production") == 0
    assert collect_sorted_keys(read_tier(spark, str(tmp_path / "production"))) == [
        1,
        2,
        3,
        4,
    ]

    write_inputs(tmp_path / "data", dim_employee=[(1, None, "Eli", "eli@shop.example")])
    assert run("refresh-model", "data", "production", "model") == 0
    assert run("refresh-report", "model", "output") == 0
    (card,) = (
        StoredTable(spark, tmp_path / "output").snapshot().read(["card"]).collect()
    )
    assert (card.Login, card.Revenue) == ("eli@shop.example", 40)


@pytest.mark.parametrize(
    "command, locations, result, rows",
    [
        ("restate", "source production", "production", 1),
        ("merge-customers", "data output", "output", 1),
        ("refresh-kpi --years 2020", "production output", "output", 1),
        ("stream-load", "source production quarantine checkpoint", "production", 2),
        ("stream-health", "source output checkpoint", "output", 2),
        ("stream-late", "source production output checkpoint", "output", 1),
        ("stream-bridge", "source production output checkpoint", "output", 1),
        ("stream-totals", "data production output checkpoint", "output", 1),
        ("stream-targets", "data production output checkpoint", "output", 1),
    ],
)
def test_table_update_commands_produce_expected_row_counts(
    spark, run, tmp_path, command, locations, result, rows
):
    write_inputs(
        tmp_path / "data",
        prod_sale=[make_sale(1, "2020-01-01")],
        customer_extract=[(1, 1)],
    )
    add_parquet_file(
        tmp_path / "source", [make_sale(2, "2020-01-02"), make_sale(3, "2020-02-01")]
    )
    assert run("adopt", "production", sales="data/prod_sale.parquet") == 0
    assert run(command, *locations.split()) == 0
    assert StoredTable(spark, tmp_path / result).read().count() == rows
