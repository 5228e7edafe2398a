"""Test the scheduled run from input to output namespace, as seen by downstream table consumers."""

from datetime import timedelta

import pytest

from casedesk import Settings
from casedesk.jobs import catalog
from casedesk.settings import DEFAULTS

NAMES = ("anchors", "refined", "classification")


@pytest.fixture
def namespaces(spark, tmp_path):
    for name in ("desk_in", "desk_out"):
        spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / name}'")
    yield "desk_in", "desk_out"
    for name in ("desk_in", "desk_out"):
        spark.sql(f"DROP DATABASE {name} CASCADE")


def settings_after_days(days: int) -> Settings:
    return Settings(now=DEFAULTS.now + timedelta(days=days))


def test_rejects_missing_input_table_or_identical_namespaces(spark, namespaces):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        catalog.run_on_catalog(spark, *namespaces, DEFAULTS)
    with pytest.raises(ValueError, match="output namespace"):
        catalog.run_on_catalog(spark, "desk_in", "DESK_IN", DEFAULTS)
    assert not spark.catalog.tableExists("desk_out.anchors")
