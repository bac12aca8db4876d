"""Tests for the rollup job and the threat report, using Parquet and JDBC rollup tables.

The JDBC tests use the Derby engine bundled with Spark, embedded in the test JVM.
"""

from __future__ import annotations

import dataclasses
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from flowsieve.jobs import maintenance, reporting
from flowsieve.operators.rollup import hourly_totals, filter_valid_keys
from flowsieve.schemas import ROLLUP, STORED_FLOW
from flowsieve.sources.reporting import JdbcRollupTable
from flowsieve.sources.stores import HarmfulStore
from tests.builders import at, create_dataframe, harmful, normal, values


@pytest.fixture
def database_table(spark):
    return JdbcRollupTable(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["parquet", "database"])
def any_site(request, site, database_table):
    return (
        dataclasses.replace(site, rollup=database_table)
        if request.param == "database"
        else site
    )


def store(site, *flows):
    flows_df = create_dataframe(site.spark, flows, STORED_FLOW)
    site.normal.append(flows_df.filter("NOT is_harmful"))
    site.harmful.upsert(flows_df.filter("is_harmful"))


def test_refresh_is_idempotent_and_rejects_groups_with_invalid_keys(any_site):
    ingestion_time = at(hours=2, minutes=30)
    store(
        any_site,
        normal(ingestion_time=ingestion_time, dur=-1.0, sbytes=2**62),
        normal(ingestion_time=ingestion_time, dur=4.0, sbytes=2**62),
        normal(proto=None),
        harmful("1", proto="p" * 33),
    )
    for _ in range(2):
        assert reporting.refresh_rollup(any_site) == (1, 2)
        assert values(any_site.rollup.read(), *ROLLUP) == [
            (at(hours=2), "tcp", "Normal", 2, 2.0**63, 2.0, 1.5)
        ]
        assert values(any_site.rejected_groups.read(), "protocol") == [None, "p" * 33]


def test_incremental_refresh_matches_full_refresh(any_site, monkeypatch):
    def refresh_and_verify():
        hours = reporting.refresh_changed_hours(any_site)
        expected_df = filter_valid_keys(
            hourly_totals(reporting.read_stored_flows(any_site))
        )
        assert values(any_site.rollup.read(), *ROLLUP) == values(expected_df, *ROLLUP)
        return [hour.hour for hour in hours]

    monkeypatch.setattr(reporting, "MAX_TIME_RANGES", 2)
    duplicates = [normal(ingestion_time=at(hours=4))] * 2
    store(any_site, *duplicates, harmful("moves", ingestion_time=at(hours=3)))
    assert refresh_and_verify() == [3, 4]
    store(
        any_site,
        harmful("moves", ingestion_time=at(hours=5)),
        normal(ingestion_time=at(hours=9), proto=None),
    )
    assert refresh_and_verify() == [3, 5, 9]
    assert refresh_and_verify() == []
    maintenance.compact_all(any_site)
    assert 4 in refresh_and_verify()


def test_missing_stores_log_warnings_and_leave_rollup_unchanged(site, caplog):
    site.rollup.replace(
        hourly_totals(create_dataframe(site.spark, [normal()], STORED_FLOW))
    )
    assert reporting.refresh_rollup(site) == (0, 0)
    assert site.rollup.read().count() == 1
    assert "no normal store" in caplog.text
    assert "no harmful store" in caplog.text


def test_report_fails_on_corrupt_store(site, tmp_path):
    store(site, normal())
    (tmp_path / "broken").mkdir()
    # Simulate a corrupt Parquet file.
    (tmp_path / "broken" / "part-0.parquet").write_text("this is not Parquet")
    broken_site = dataclasses.replace(
        site, harmful=HarmfulStore(site.spark, tmp_path / "broken")
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        reporting.write_threat_report(broken_site, at(), str(tmp_path / "report.txt"))
    assert site.rollup.read().isEmpty()
    assert not (tmp_path / "report.txt").exists()


def test_report_excludes_partially_covered_hour(site, tmp_path):
    path = tmp_path / "report.txt"
    reporting.write_threat_report(site, at(), str(path))
    assert (
        path.read_text() == "=== THREAT SUMMARY (last 24h) ===\n  No rollup data yet.\n"
    )

    in_window = {"ingestion_time": at(hours=1)}
    store(
        site,
        normal(ingestion_time=at(minutes=59)),
        normal(**in_window),
        normal(**in_window),
        harmful("1", **in_window),
    )
    reporting.write_threat_report(site, at(hours=24, minutes=1), str(path))
    assert (
        path.read_text()
        == "=== THREAT SUMMARY (last 24h) ===\n  Normal: 2 events\n  DoS: 1 events\n"
    )


def test_jdbc_replace_preserves_existing_rows_on_primary_key_violation(
    spark, database_table
):
    totals_df = hourly_totals(create_dataframe(spark, [normal()], STORED_FLOW))
    database_table.replace(totals_df)
    duplicate_key_df = hourly_totals(
        create_dataframe(spark, [normal(), normal()], STORED_FLOW)
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database_table.replace(totals_df.union(duplicate_key_df))
    assert database_table.read().collect() == totals_df.collect()


def test_credentials_are_extracted_from_database_url(spark):
    # These are dummy credentials.
    table = JdbcRollupTable.from_url(
        spark, "postgresql://analyst:not%40real@db.example:5432/reporting"
    )
    assert table.url == "jdbc:postgresql://db.example:5432/reporting"
    assert table.properties == {"user": "analyst", "password": "not@real"}
    assert "not@real" not in repr(table)
