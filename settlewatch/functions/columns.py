"""Column expressions shared by every job.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Status and side codes are compared as exact text: a lower-case or padded
status is not one of the codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trade statuses that mean a settlement failure (a "suspension").
FAILURE_STATUSES = ("FLAR", "RFSL", "SFSL", "PLAR")
# Statuses counted by the buyer and seller history rates.
HISTORY_FAILURE_STATUSES = ("RFSL", "SFSL")
SETTLED_STATUS = "OK"
OPEN_STATUS = "OPEN"
# Settlement types: the trader buys on XRVP rows and sells on XDVP rows.
BUY_SIDE = "XRVP"
SELL_SIDE = "XDVP"

HIGH_RISK = "HIGH RISK"
LOW_RISK = "LOW RISK"
# Display names of the three reporting outcomes.
OUTCOME_SUSPENDED = "Confirmed Suspension"
OUTCOME_SETTLED = "Settled OK"
OUTCOME_PENDING = "Pending / OPEN"

DATE_FORMAT = "yyyy-MM-dd"
FAR_FUTURE_DAY = "9999-12-31"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd`` to a date; any other text (or an impossible date) gives NULL."""
    return F.try_to_date(col_(c), DATE_FORMAT)


def is_failure(status: str | Column) -> Column:
    """True for the four failure codes, false otherwise (NULL status gives false)."""
    return F.coalesce(col_(status).isin(*FAILURE_STATUSES), F.lit(False))


def fail_status(status: str | Column) -> Column:
    """Training label: 1 for a failure code, else 0 (OPEN, OK, NULL and other text)."""
    return is_failure(status).cast("int")


def is_suspension(status: str | Column) -> Column:
    """Reporting label: 1 failure, 0 settled OK, NULL pending or unknown."""
    s = col_(status)
    return F.when(s.isin(*FAILURE_STATUSES), F.lit(1)).when(s == SETTLED_STATUS, F.lit(0)).cast("int")


def outcome(is_susp: str | Column) -> Column:
    """Outcome bucket of a three-valued label."""
    v = col_(is_susp)
    return F.when(v == 1, OUTCOME_SUSPENDED).when(v == 0, OUTCOME_SETTLED).otherwise(OUTCOME_PENDING)


def risk_label(predicted: str | Column) -> Column:
    p = col_(predicted)
    return F.when(p == 1, HIGH_RISK).when(p == 0, LOW_RISK)


def threshold_decision(probability: str | Column, threshold: float = 0.5) -> Column:
    """1 when the unrounded probability reaches the threshold, 0 below, NULL without a score."""
    p = col_(probability)
    return F.when(p.isNull(), F.lit(None)).otherwise((p >= F.lit(threshold)).cast("int")).cast("int")


def after_cutoff(trade_time: str | Column) -> Column:
    """1 when ``HH:MM:SS`` is after 15:00 (hour > 15, or 15 with minute > 0; seconds ignored).

    NULL time gives NULL.
    """
    parts = F.split(col_(trade_time), ":")
    hour = parts.getItem(0).try_cast("int")
    minute = parts.getItem(1).try_cast("int")
    late = (hour > 15) | ((hour == 15) & (minute > 0))
    return F.when(col_(trade_time).isNull(), F.lit(None)).otherwise(F.coalesce(late, F.lit(False)).cast("int")).cast("int")


def surrogate_key(c: str | Column) -> Column:
    """Lookup-free warehouse key: first 15 hex digits of the md5 of the text, as bigint.

    60 bits, always non-negative, NULL for NULL.
    """
    return F.conv(F.substring(F.md5(col_(c)), 1, 15), 16, 10).cast("bigint")


def date_key(day: str | Column) -> Column:
    """``yyyyMMdd`` of a date as bigint."""
    return F.date_format(col_(day), "yyyyMMdd").cast("bigint")


def month_text(day: str | Column) -> Column:
    return F.date_format(col_(day), "yyyy-MM")


def day_name(day: str | Column) -> Column:
    return F.date_format(col_(day), "EEEE")


def day_of_week(day: str | Column) -> Column:
    """0 = Monday … 6 = Sunday."""
    return F.weekday(col_(day)).cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never infinite)."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def round_half_up(c: str | Column, places: int) -> Column:
    """Spark's ``round`` rounds half up, as SQL does."""
    return F.round(col_(c), places)


def exact_mean(c: str | Column, scale: int = 6, digits: int = 10) -> Column:
    """Mean computed in decimal arithmetic, so rounding it afterwards is exact.

    A double sum depends on the order of the rows; the decimal sum does not,
    so a half-up rounding of the mean gives the same digits on every run.
    Values are taken at ``scale`` decimal places (scores carry 4).
    """
    return F.avg(col_(c).cast(f"decimal({digits + scale},{scale})"))


def rounded_mean(c: str | Column, places: int, scale: int = 6, digits: int = 10) -> Column:
    """Mean rounded half-up to ``places``, as a double (NULL when there is no value).

    ``digits`` integer digits and ``scale`` decimals bound the values averaged.
    """
    return F.round(exact_mean(c, scale, digits), places).cast("double")


def select_available(df, wanted):
    """Keep the wanted columns that the frame has, in the wanted order."""
    have = set(df.columns)
    return df.select([c for c in wanted if c in have])


def require_columns(df, required) -> None:
    """Raise ValueError naming the missing required columns in ascending order."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
