"""Tests for the named corpus queries against the generated tables."""

from hashlib import sha256

import duckdb
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tillbook.llm import queries
from tillbook.llm.columns import read_corpus_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def run_reference_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.warc_round_trip, "warc_round_trip"),
        (queries.repeated_passages, "repeated_passages"),
        (queries.quality_verdicts, "quality_base_figures"),
        (queries.page_texts, "article_blocks"),
        (queries.secret_findings, "secret_base_spans"),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    columns, expected = run_reference_sql(data_dir, queries.load_reference_sql(sql))
    assert_same_rows(query(spark, data_dir).select(columns).collect(), expected)


def test_quality_verdicts_agree_with_labels(spark, data_dir):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, data_dir).join(labels_df, "doc_id")
    verdicts_df = verdicts_df.filter("NOT base_failed")
    pass_rates = dict(
        verdicts_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_detects_all_quoted_benchmark_items(spark, data_dir):
    _, quoted_items = run_reference_sql(
        data_dir, queries.load_reference_sql("quoted_items")
    )
    overlaps_df = queries.benchmark_overlaps(spark, data_dir).selectExpr(
        "doc_id", "explode(items)"
    )
    assert quoted_items and set(quoted_items) <= set(overlaps_df.collect())


def get_join_schemas(plan) -> list[str]:
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    node_schemas = [plan.schema().catalogString()] if plan.nodeName() == "Join" else []
    return node_schemas + [
        schema for child in children for schema in get_join_schemas(child)
    ]


@pytest.mark.parametrize("query", [queries.benchmark_overlaps, queries.secret_findings])
def test_findings_report_excludes_text_column_from_joins(at_scale, data_root, query):
    report_df = query(at_scale, str(data_root / "sf0.001"))
    schemas = get_join_schemas(report_df._jdf.queryExecution().optimizedPlan())
    assert schemas and not [schema for schema in schemas if "text:" in schema]


def test_findings_are_sorted_by_start_offset_in_code_points(spark, tmp_path):
    # Dummy token for testing.
    row = (1, "é token=" + "0123456789ab" * 2, "en", "web")
    spark.createDataFrame([row], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:32,hex:8:32"
    expected = (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans, 2, 0)
    assert queries.secret_findings(spark, str(tmp_path)).collect() == [expected]


def test_assignment_span_starts_at_name_and_detection_depends_on_value(
    either_plan, tmp_path
):
    # Dummy credentials for testing.
    access_key = "AKIA" + "MADEUP42" * 2
    cases = [
        ('😀 "Api_Key" : "made.up"', "assign:3:22", "assign:3:22"),
        ("password = short", "", ""),
        (
            f"{access_key} SECRET={access_key}",
            *["access:0:20,assign:21:48,access:28:48"] * 2,
        ),
        (
            "Bearer madeUpBearerValue012 token=madeup",
            "assign:28:40",
            "bearer:7:27,assign:28:40",
        ),
    ]
    rows = [(doc_id, case[0], "en", "web") for doc_id, case in enumerate(cases)]
    either_plan.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings_df = queries.secret_findings(either_plan, str(tmp_path)).orderBy("doc_id")
    expected = [
        (sha256(base_spans.encode()).hexdigest(), spans)
        for _, base_spans, spans in cases
    ]
    assert findings_df.select("base_sha256", "spans").collect() == expected
