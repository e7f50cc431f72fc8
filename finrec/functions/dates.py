"""Date columns: ``yyyyMMdd`` strings with junk, ages and audit stamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def real_date(col: Column | str) -> Column:
    """The date of an 8-digit ``yyyyMMdd`` string that forms a real calendar date.

    Anything else (``00000000``, ``20010230``, ``1985-03-04``,
    blanks, ``'null'``) gives null; ``00010101``, ``11110101`` and
    ``99991231`` are real dates.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def is_real_date(col: Column | str) -> Column:
    return real_date(col).isNotNull()


def parse_day(value: str) -> datetime:
    """Parse a run date or timestamp parameter (``yyyy-MM-dd[ HH:mm]``)."""
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d", "%Y%m%d"):
        try:
            return datetime.strptime(value, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def ymd(value: str) -> str:
    """``yyyyMMdd`` of a date or timestamp parameter."""
    return parse_day(value).strftime("%Y%m%d")


def age_years(birth_date: Column | str, as_of: str) -> Column:
    """Completed years between a ``yyyyMMdd`` birth date and ``as_of``.

    One less before the birthday: born 20000229 is 22 on 2023-02-28 and 23 on
    2023-03-01. Null when the birth date is not a real date.
    """
    birth = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    as_of_number = int(ymd(as_of))
    return F.when(
        is_real_date(birth),
        F.floor((F.lit(as_of_number) - birth.cast("long")) / F.lit(10000)).cast("int"),
    )


def audit_values(run_ts: str) -> dict[str, str]:
    """Base date, ETL date and minute stamp of one run."""
    ts = parse_day(run_ts)
    return {
        "base_date": ts.strftime("%Y%m%d"),
        "etl_date": ts.strftime("%Y%m%d"),
        "saved_at": ts.strftime("%Y%m%d%H%M"),
    }


def audit_columns(run_ts: str) -> dict[str, Column]:
    """Literal audit columns of one run, for ``withColumns``."""
    return {k: F.lit(v) for k, v in audit_values(run_ts).items()}
