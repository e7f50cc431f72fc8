"""Standing tables, catalogue tables and what belongs to one extract alone."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from finrec.config import DEFAULT_AS_OF
from finrec.plans import features, holdings, segments
from finrec.sources import catalog, schemas, storage, validated
from finrec.sources.standing import StandingTable
from finrec.sources.tables import table_path
from helpers import assert_same_rows

ROWS = [("a", "20260101", "02", 1.5), ("a", "20260101", "02", 1.5), (None, "20260101", "01", None), ("b", "20260102", "02", 2.0)]
SCHEMA = "customer_id string, base_date string, method_code string, score double"


@pytest.fixture
def table(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    made = StandingTable(spark, str(tmp_path / "t"), rows.schema, ["base_date", "method_code"])
    made.replace(rows)
    return made


def rows_of(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_replacing_keeps_all_other_rows(spark, table):
    assert rows_of(table) == sorted(ROWS, key=str)
    table.replace(spark.createDataFrame([("c", "20260101", "02", 3.0)], SCHEMA), base_date="20260101", method_code="02")
    assert rows_of(table) == sorted([*ROWS[2:], ("c", "20260101", "02", 3.0)], key=str)
    table.replace(spark.createDataFrame([], SCHEMA), base_date="20260102", method_code="02")
    assert rows_of(table) == sorted([ROWS[2], ("c", "20260101", "02", 3.0)], key=str)


def test_failed_or_overtaken_run_leaves_the_table(spark, table):
    bad = spark.createDataFrame([("c", "20260101", "02", "x")], SCHEMA.replace("double", "string")).selectExpr(
        "customer_id", "base_date", "method_code", "cast(raise_error('stopped') as double) score"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(bad, base_date="20260101", method_code="02")
    assert rows_of(table) == sorted(ROWS, key=str)
    with pytest.raises(FileExistsError):
        storage.write_text(spark, f"{table.root}/versions/{1:09d}", "")


def test_catalogue_tables_serve_the_daily_jobs(spark, duck, sf001, sf0001, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS bank_day")
    assert_same_rows(catalog.source_catalog_load(spark, sf001, "bank_day"), duck, catalog.SOURCE_CATALOG_LOAD_SQL)
    by_name = features.deposit_features(spark, "catalog:bank_day")
    assert sorted(by_name.collect()) == sorted(features.deposit_features(spark, sf001).collect())
    before = segments.asset_debt_totals(spark, "catalog:bank_day").count()
    # A made-up extract whose last table lacks a column.
    for name in schemas.SCHEMAS:
        rows = spark.read.parquet(table_path(sf0001, name))
        (rows.drop("label_code") if name == "group_membership" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="group_membership"):
        catalog.load_catalog(spark, str(tmp_path), "bank_day")
    with pytest.raises(AnalysisException):
        catalog.load_catalog(spark, str(tmp_path / "missing"), "bank_day")
    assert spark.table("bank_day.customers").count() == spark.read.parquet(table_path(sf001, "customers")).count()
    catalog.load_catalog(spark, sf0001, "bank_day")
    assert spark.table("bank_day.customers").count() == spark.read.parquet(table_path(sf0001, "customers")).count()
    assert segments.asset_debt_totals(spark, "catalog:bank_day").count() < before


def test_extracts_with_one_output_folder_keep_their_own_features(spark, sf001, sf0001, tmp_path):
    spark.conf.set("finrec.output.dir", str(tmp_path))
    try:
        features.customer_features_daily(spark, sf0001)
        for extract in (sf001, sf0001):
            want = features.customer_features(spark, extract, DEFAULT_AS_OF).count()
            assert segments.asset_debt_totals(spark, extract).count() == want
    finally:
        spark.conf.unset("finrec.output.dir")


def test_placeholders_are_no_open_dates(spark):
    days = ["00010101", "11110101", "00000000", "null", "", "20010230", "99991231", "20240229", None]
    rows = [("c", "i", str(i), "N", "p", 1001, day, 1, 1, None) for i, day in enumerate(days)]
    clean, _ = validated.bank_account_rows(spark.createDataFrame(rows, schemas.SCHEMAS["bank_accounts"]))
    assert {r.opened_on for r in clean.collect() if r.opened_day} == {"99991231", "20240229"}


def test_names_with_line_breaks_survive_the_csv_hand_off(spark, tmp_path):
    rows = [("c1", "i", name, 2, "INOUT") for name in ("two\nlines", "dos\r\nlines", ' "quoted", ', "", None, "plain")]
    holdings.write_holdings_csv(spark.createDataFrame(rows, schemas.HOLDINGS_SCHEMA), str(tmp_path / "csv"))
    assert sorted(map(str, holdings.read_holdings_csv(spark, str(tmp_path / "csv")).collect())) == sorted(
        map(str, spark.createDataFrame(rows, schemas.HOLDINGS_SCHEMA).collect())
    )
