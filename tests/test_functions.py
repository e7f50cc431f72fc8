"""Column functions on hand-built rows, including junk values."""

from __future__ import annotations

from pyspark.sql import functions as F
from finrec.functions.codes import category_code, postal_region, relabel_category, session_bucket
from finrec.functions.dates import age_years, audit_values, real_date


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_postal_region(spark):
    codes = ["01234", "41234", "412345", "612-345", "81234", "012345", "1234", "   ", "", None, "N/A", "712345678"]
    rows = _one_col(spark, codes).select("x", postal_region("x").alias("r")).collect()
    got = {r.x: r.r for r in rows}
    assert got["01234"] == 0
    assert got["41234"] == 4
    assert got["412345"] == 1
    assert got["612-345"] == 4
    assert got["81234"] is None
    assert got["012345"] is None
    assert got["1234"] is None
    assert got["   "] is None
    assert got[""] is None
    assert got[None] is None
    assert got["N/A"] is None
    assert got["712345678"] == 7


def test_real_date_rejects_junk(spark):
    values = ["20240229", "20230229", "00000000", "11110101", "00010101", "99991231", "1985-03-04", "", " ", "null", "19851340", None]
    got = {r.x: r.d for r in _one_col(spark, values).select("x", real_date("x").alias("d")).collect()}
    assert got["20240229"] is not None
    assert got["20230229"] is None
    assert got["00000000"] is None
    assert got["11110101"] is not None  # a real (if implausible) calendar date
    assert got["00010101"] is not None
    assert got["99991231"] is not None
    for junk in ["1985-03-04", "", " ", "null", "19851340", None]:
        assert got[junk] is None


def test_age_years_birthday_rule(spark):
    df = _one_col(spark, ["20000229", "00000000", None])
    on_28 = {r.x: r.a for r in df.select("x", age_years("x", "2023-02-28").alias("a")).collect()}
    on_01 = {r.x: r.a for r in df.select("x", age_years("x", "2023-03-01").alias("a")).collect()}
    assert on_28["20000229"] == 22
    assert on_01["20000229"] == 23
    assert on_28["00000000"] is None and on_28[None] is None


def test_session_bucket(spark):
    df = spark.createDataFrame([(n,) for n in [1, 2, 3, 4, 5, 40]], "n long")
    assert [r.b for r in df.select(session_bucket("n").alias("b")).collect()] == [1, 2, 3, 3, 4, 4]


def test_category_codes_and_relabel(spark):
    cats = ["소비", "자산", "플랜", "기타", "공통", "서비스 가입", "이벤트", " 소비", None]
    df = _one_col(spark, cats).select("x", category_code(relabel_category("x")).alias("c"))
    got = {r.x: r.c for r in df.collect()}
    assert got == {"소비": 1, "자산": 2, "플랜": 3, "기타": 4, "공통": 4, "서비스 가입": 4, "이벤트": 0, " 소비": 0, None: 0}


def test_audit_values():
    assert audit_values("2027-01-01 09:30") == {"base_date": "20270101", "etl_date": "20270101", "saved_at": "202701010930"}


def test_real_date_keeps_whole_strings(spark):
    # The pattern must match the whole value, not a prefix of it.
    df = _one_col(spark, ["202401011", "2024010"]).select(real_date("x").alias("d"))
    assert [r.d for r in df.collect()] == [None, None]
    assert df.where(F.col("d").isNotNull()).count() == 0
