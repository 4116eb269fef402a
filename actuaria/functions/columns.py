"""Scalar column expressions, all built-in Spark functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from actuaria.study import DEFAULT_LABEL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_part(c) -> Column:
    """Unambiguous text of one key part: 'N' for null, else '<length>:<text>'.

    Length-prefixing keeps ('a/b', 'c') and ('a', 'b/c') apart once parts are
    joined with '/', and the null marker keeps a null apart from the text 'N'.
    """
    s = _col(c).cast("string")
    return F.when(s.isNull(), F.lit("N")).otherwise(
        F.concat(F.length(s).cast("string"), F.lit(":"), s)
    )


def priority(seed: str, tag: str, *parts) -> Column:
    """Repeatable draw order: lowercase hex MD5 of 'seed/tag/enc(p1)/enc(p2)/...'.

    Unlike ``rand(seed)`` the value depends only on the row's own key, so a
    draw is identical whatever the partitioning, executor count or retry.
    """
    return F.md5(
        F.concat_ws("/", F.lit(seed), F.lit(tag), *[encode_part(p) for p in parts])
    )


def year_start(year_col="report_year") -> Column:
    """1 January of an integer year, as a date.  A malformed year fails loudly."""
    return F.to_date(_col(year_col).cast("string"), "yyyy")


def service_year(date_col="service_date") -> Column:
    """Calendar year of a service date (null stays null)."""
    return F.year(_col(date_col))


def default_label(c, default: str = DEFAULT_LABEL) -> Column:
    """Replace a null label with the default label."""
    return F.coalesce(_col(c), F.lit(default))


def utc_date(ts_col) -> Column:
    """Calendar day of an instant read in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts_col)) / F.lit(86_400_000_000)).cast("int")
    )


def year_range(date_col, years) -> Column:
    """``year(date) in years`` written as half-open date ranges so that the
    predicate reaches the Parquet reader (``year()`` itself is not pushed)."""
    years = sorted(set(int(y) for y in years))
    c = _col(date_col)
    spans = []
    for y in years:
        if spans and spans[-1][1] == y:
            spans[-1][1] = y + 1
        else:
            spans.append([y, y + 1])
    cond = None
    for lo, hi in spans:
        part = (c >= F.lit(f"{lo:04d}-01-01").cast("date")) & (
            c < F.lit(f"{hi:04d}-01-01").cast("date")
        )
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)
