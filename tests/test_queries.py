"""Test every named query against its reference SQL on generated, dirty and empty tables.

The physical plans for each query's result and writes must contain no cross joins or Python UDFs.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import write_dirty_inputs, write_inputs
from tests.comparison import assert_matches_sql
from tillbook.catalog import all_queries
from tillbook.operators import joins, keysets

QUERIES = all_queries()


def _check_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


def _checked_write(writer, *arguments, write=DataFrameWriter.parquet, **options):
    _check_plan(writer._df)
    write(writer, *arguments, **options)


def _check_query(query, session, data_dir):
    result_df = query.run(session, data_dir)
    if query.sql:
        assert_matches_sql(result_df, query.sql, data_dir)
    else:
        result_df.collect()
    _check_plan(result_df)


@pytest.fixture(scope="module", params=["generated", "messy at scale", "empty"])
def checks(request, spark, data_root, tmp_path_factory):
    """Check the selected queries concurrently on one dataset and yield futures by query name."""
    session = spark.newSession()
    input_dir = tmp_path_factory.mktemp("inputs")
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", _checked_write)
        if request.param == "generated":
            data_dir = str(data_root / "sf0.01")
        elif request.param == "empty":
            data_dir = write_inputs(input_dir)
        else:
            data_dir = write_dirty_inputs(input_dir, seed=1)
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            patch.setattr(joins, "ROWS_PER_SHARE", 10)
            patch.setattr(keysets, "MOST_RANGES", 8)
        pool = ThreadPoolExecutor(4)
        yield {
            name: pool.submit(_check_query, query, session, data_dir)
            for name, query in QUERIES.items()
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(checks, name):
    checks[name].result()
