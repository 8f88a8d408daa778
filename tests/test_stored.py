"""Test stored tables, schema validation and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    add_parquet_file,
    collect_sorted_keys,
    make_sale,
    make_sales_df,
)
from tillbook.errors import ConcurrentPublish, SchemaMismatch, TillbookError
from tillbook.plans.loading.production import ProductionTable
from tillbook.sources import stored
from tillbook.sources.inputs import adopt, read_tier
from tillbook.sources.schemas import SALE_SCHEMA
from tillbook.sources.scratch import Scratch, get_scratch_root
from tillbook.sources.stored import StoredTable


def test_draft_is_not_visible_until_published(spark, tmp_path):
    table = StoredTable(spark, tmp_path, SALE_SCHEMA)
    draft = table.snapshot().draft(make_sales_df(spark, [make_sale(1, "2020-01-01")]))
    assert collect_sorted_keys(table.read()) == []
    assert table.unused_folders() == [draft.folder.uri]
    draft.publish()
    assert collect_sorted_keys(StoredTable(spark, tmp_path).read()) == [1]
    assert table.unused_folders() == []


def test_reader_keeps_its_snapshot_after_overwrite(spark, tmp_path):
    table = StoredTable(spark, tmp_path, SALE_SCHEMA)
    snapshot_df = table.overwrite(
        make_sales_df(spark, [make_sale(1, "2020-01-01")])
    ).read()
    table.overwrite(make_sales_df(spark, [make_sale(2, "2020-01-01")]))
    assert (collect_sorted_keys(snapshot_df), collect_sorted_keys(table.read())) == (
        [1],
        [2],
    )


def test_concurrent_publish_rejects_second_writer(spark, tmp_path):
    table = StoredTable(spark, tmp_path, SALE_SCHEMA)
    first_draft, second_draft = (
        table.snapshot().draft(make_sales_df(spark, [make_sale(key, "2020-01-01")]))
        for key in (1, 2)
    )
    first_draft.publish()
    with pytest.raises(ConcurrentPublish):
        second_draft.publish()
    assert collect_sorted_keys(table.read()) == [1]
    assert table.unused_folders() == []


def test_partition_overwrite_hides_adopted_rows_without_modifying_source(
    spark, tmp_path
):
    rows = [make_sale(1, "2020-01-05"), make_sale(2, "2020-02-05"), make_sale(3, None)]
    source_dir = add_parquet_file(tmp_path / "original", rows)
    table = adopt(ProductionTable(spark, tmp_path / "table"), source_dir)
    replacement_df = make_sales_df(spark, [make_sale(4, "2020-02-06")])
    snapshot = (
        table.snapshot().draft(replacement_df, replacing=["2020-02-01"]).publish()
    )
    assert collect_sorted_keys(table.read()) == [1, 3, 4]
    assert collect_sorted_keys(snapshot.read(["2020-01-01", "2020-02-01"])) == [1, 4]
    assert collect_sorted_keys(read_tier(spark, source_dir)) == [1, 2, 3]
    with pytest.raises(TillbookError, match="in use"):
        adopt(table, source_dir)
    cloned_table = adopt(ProductionTable(spark, tmp_path / "copy"), table.root.uri)
    assert collect_sorted_keys(cloned_table.read()) == [1, 3, 4]


def test_directory_with_unmanaged_data_is_not_treated_as_empty_table(spark, tmp_path):
    with pytest.raises(TillbookError, match="holds other data"):
        ProductionTable(
            spark, add_parquet_file(tmp_path, [make_sale(1, "2020-01-01")])
        ).snapshot()


def test_columns_are_matched_by_name(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        [make_sale(7, "2020-01-01", city_key=3)],
        StructType(SALE_SCHEMA.fields[::-1]),
    )
    df = read_tier(spark, str(tmp_path))
    assert df.schema == SALE_SCHEMA
    assert df.first()[:2] == (7, 3)


def test_missing_columns_and_type_mismatches_are_rejected(spark, tmp_path):
    df = make_sales_df(spark, [make_sale(1, "2020-01-01")]).drop("profit")
    invalid_df = df.withColumn("quantity", df.quantity.cast("string"))
    invalid_df.write.parquet(str(tmp_path / "faulty"))
    message = "quantity is string, expected int; profit is missing"
    with pytest.raises(SchemaMismatch, match=message):
        read_tier(spark, str(tmp_path / "faulty"))
    with pytest.raises(SchemaMismatch, match=message):
        StoredTable(spark, tmp_path / "table", SALE_SCHEMA).overwrite(invalid_df)


def test_scratch_uses_shared_directory_and_is_cleaned_up(spark):
    with Scratch(spark) as scratch:
        spill_file = Path(
            scratch.spill(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert (
            spill_file.is_relative_to(get_scratch_root(spark).removeprefix("file:"))
            and spill_file.exists()
        )
    assert not spill_file.exists()


def test_scratch_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TillbookError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("partition_by", [None, "sale_key % 2"])
def test_compaction_limits_folder_count_across_appends(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(stored, "MOST_FOLDERS", 3)
    table = StoredTable(spark, tmp_path, SALE_SCHEMA, partition_by)
    initial_snapshot = table.overwrite(
        make_sales_df(spark, [make_sale(key, None) for key in range(20, 40_000)])
    )
    for batch_id in range(10):
        table.snapshot().append(
            make_sales_df(spark, [make_sale(batch_id, None)]), {"stream": batch_id}
        )
        assert table.snapshot().manifest.version == batch_id + 2
    final_snapshot = table.snapshot()
    assert all(
        len(final_snapshot.folders([partition])) <= 3
        for partition in final_snapshot.partitions
    )
    assert set(initial_snapshot.folders()) < set(final_snapshot.folders())
    assert collect_sorted_keys(final_snapshot.read()) == [
        *range(10),
        *range(20, 40_000),
    ]

    unused_folders = table.unused_folders()
    final_snapshot.append(make_sales_df(spark, []), {"stream": 10})
    assert (
        table.snapshot().manifest == final_snapshot.manifest
        and table.unused_folders() == unused_folders
    )
