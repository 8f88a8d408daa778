"""Shared fixtures for the Spark session and generated test data."""

import os
from pathlib import Path

import pytest

from tillbook.operators import joins, keysets
from tillbook.session import build_session
from tillbook.sources.stored import Snapshot


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Return a session that forces the query plans used for large tables.

    Disables auto-broadcast, treats keys with 4 or more rows as hot, and coarsens key range filters.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 3)
    monkeypatch.setattr(keysets, "MOST_RANGES", 3)
    return session


@pytest.fixture(params=["spark", "at_scale"])
def either_plan(request):
    """Run a test once with small-table query plans and once with large-table query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lossy_storage(monkeypatch):
    """Simulate data loss by deleting one file from each draft snapshot before validation."""
    original_draft = Snapshot.draft

    def write_and_delete_file(*args, **kwargs):
        draft = original_draft(*args, **kwargs)
        next(Path(draft.folder.uri).rglob("*.parquet")).unlink()
        return draft

    monkeypatch.setattr(Snapshot, "draft", write_and_delete_file)
