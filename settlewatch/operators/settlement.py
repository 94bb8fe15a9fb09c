"""Settlement follow-up: who fails with whom, what is overdue, which deals disagree, what was amended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlewatch.functions.columns import OPEN_STATUS, SETTLED_STATUS, is_failure, is_suspension, month_text, parse_day
from settlewatch.functions.components import connected_components
from settlewatch.sources.tables import TRADES_SCHEMA

RECENT_DAYS = 30


def participant(c: str) -> Column:
    """Participant id without regard to case and edge spaces."""
    return F.upper(F.trim(F.col(c)))


def _failure_counts(prefix: str = "", within: Column | None = None) -> list[Column]:
    """Counts of trades, settled or failed ones, and failures, and the failure rate, of the rows ``within``."""
    within = F.lit(True) if within is None else within
    settled = F.count_if(within & F.col("suspended").isNotNull())
    failures = F.count_if(within & (F.col("suspended") == 1))
    return [
        F.count_if(within).alias(f"{prefix}trades"),
        settled.alias(f"{prefix}settled"),
        failures.alias(f"{prefix}failures"),
        F.try_divide(failures.cast("double"), settled).alias(f"{prefix}failure_rate"),
    ]


def counterparty_pairs(lt: DataFrame, as_of: str) -> DataFrame:
    """Failure rate of each trader with each counterparty, over all days and over the last 30."""
    end = F.lit(as_of).cast("date")
    t = lt.filter(F.col("trader_id").isNotNull() & F.col("counterparty_id").isNotNull() & (F.col("day") <= end)).select(
        participant("trader_id").alias("trader_id"),
        participant("counterparty_id").alias("counterparty_id"),
        "day",
        is_suspension("trade_status").alias("suspended"),
    )
    recent = F.col("day") >= F.date_sub(end, RECENT_DAYS)
    return t.groupBy("trader_id", "counterparty_id").agg(*_failure_counts(), *_failure_counts("recent_", recent))


def trading_day_failures(lt: DataFrame, calendar: DataFrame) -> DataFrame:
    """Failures on trading and on closure days of each month, from the first to the last day with a trade."""
    per_day = lt.groupBy(F.col("day").alias("full_date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(is_suspension("trade_status")).alias("settled"),
        F.count_if(is_failure("trade_status")).alias("failures"),
    )
    # One row per calendar date: small enough for a single window.
    everything = Window.partitionBy()
    traded = F.when(F.col("trades").isNotNull(), F.col("full_date"))
    days = (
        calendar.select("full_date", "is_trading_day")
        .join(per_day, "full_date", "left")
        .withColumn("_from", F.min(traded).over(everything))
        .withColumn("_to", F.max(traded).over(everything))
        .filter(F.col("full_date").between(F.col("_from"), F.col("_to")))
    )
    rate = F.try_divide(F.col("failures").cast("double"), F.col("settled"))
    return (
        days.groupBy(month_text("full_date").alias("month"), "is_trading_day")
        .agg(
            F.count(F.lit(1)).alias("calendar_days"),
            F.count_if(F.col("trades").isNull()).alias("days_without_trades"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("trades", "settled", "failures")],
        )
        .withColumn("failure_rate", rate)
        .withColumn("failure_rate_text", F.when(rate.isNull(), "—").otherwise(F.format_string("%.1f%%", rate * 100)))
    )


def unsettled_after_due_date(lt: DataFrame, as_of: str) -> DataFrame:
    """Trades open or failed at ``as_of`` whose settlement date (``due``) has passed."""
    end = F.lit(as_of).cast("date")
    unsettled = is_failure("trade_status") | (F.col("trade_status") == OPEN_STATUS)
    settled_by_then = F.coalesce(parse_day("settled_date") <= end, F.lit(False))
    return lt.withColumn("due", parse_day("settlement_date")).filter(unsettled & (F.col("due") < end) & ~settled_by_then)


def overdue_settlements(lt: DataFrame, as_of: str) -> DataFrame:
    """Number, amount and age of each participant's overdue trades in each currency."""
    return (
        unsettled_after_due_date(lt, as_of)
        .filter(F.col("trader_id").isNotNull())
        .groupBy("trader_id", "trade_currency")
        .agg(
            F.count(F.lit(1)).alias("overdue_trades"),
            F.sum("settlement_amount").alias("overdue_amount"),
            F.min("due").alias("oldest_due_date"),
            F.avg(F.date_diff(F.lit(as_of).cast("date"), F.col("due"))).alias("mean_days_overdue"),
        )
    )


def failure_chains(lt: DataFrame, as_of: str) -> DataFrame:
    """Participants linked by overdue trades in one security, directly or through others, as one row per chain."""
    overdue = (
        unsettled_after_due_date(lt, as_of)
        .filter(F.col("trader_id").isNotNull() & F.col("counterparty_id").isNotNull())
        .select(
            F.struct("security_id", participant("trader_id").alias("id")).alias("a"),
            F.struct("security_id", participant("counterparty_id").alias("id")).alias("b"),
            "due",
        )
    )
    # One row per pair from here on, however many trades it has.
    links = overdue.groupBy("a", "b").agg(F.count(F.lit(1)).alias("trades"), F.min("due").alias("due"))
    chains = connected_components(links.select("a", "b"))
    # Both ends of a link are in one chain; a participant dealing only with itself is its own.
    members = (
        links.select(F.explode(F.array(F.struct("a", "trades", "due"), F.struct(F.col("b").alias("a"), F.lit(0).cast("bigint").alias("trades"), "due"))).alias("m"))
        .groupBy(F.col("m.a").alias("node"))
        .agg(F.sum("m.trades").alias("trades"), F.min("m.due").alias("due"))
    )
    return (
        members.join(chains, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("chain"))
        .agg(F.count(F.lit(1)).alias("participants"), F.sum("trades").alias("unsettled_trades"), F.min("due").alias("oldest_due_date"))
        .select("chain.security_id", F.col("chain.id").alias("first_participant"), "participants", "unsettled_trades", "oldest_due_date")
    )


def amendments(trades: DataFrame) -> DataFrame:
    """Every column that changed between two deliveries of a trade, with its old and new value."""
    fields = [f for f in TRADES_SCHEMA.fields if f.name not in ("trade_reference", "received_at")]
    versions = trades.select(
        "trade_reference",
        "received_at",
        F.lag(F.struct(*trades.columns)).over(Window.partitionBy("trade_reference").orderBy("received_at")).alias("old"),
        F.struct(*[f.name for f in fields]).alias("new"),
    )

    def change(f: T.StructField) -> Column:
        old, new = F.col("old")[f.name], F.col("new")[f.name]
        text = isinstance(f.dataType, T.StringType)
        no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
        values = F.struct(
            F.lit(f.name).alias("column_name"),
            (old if text else no_text).alias("old_text"),
            (new if text else no_text).alias("new_text"),
            (no_number if text else old.cast("double")).alias("old_number"),
            (no_number if text else new.cast("double")).alias("new_number"),
        )
        return F.when(~old.eqNullSafe(new), values)

    return (
        versions.filter(F.col("old").isNotNull())
        .select(
            "trade_reference",
            F.col("received_at").alias("changed_at"),
            F.col("old.received_at").alias("previous_at"),
            F.explode(F.array_compact(F.array(*[change(f) for f in fields]))).alias("c"),
        )
        .select("trade_reference", "changed_at", "c.column_name", "previous_at", "c.old_text", "c.new_text", "c.old_number", "c.new_number")
    )


LEG_FLAGS = [
    "missing_leg", "one_sided_link", "same_side", "security_differs", "quantity_differs", "price_differs",
    "amount_differs", "currency_differs", "due_date_differs", "participants_differ", "one_leg_failed",
]


def disagreeing_legs(lt: DataFrame) -> DataFrame:
    """Pairs of trades that name each other as legs of one deal but differ, or of which one is missing."""
    legs = lt.select(
        "trade_reference", "matched_trade_ref", "settlement_type", "security_id", "trade_quantity", "trade_price",
        "settlement_amount", "trade_currency", "trade_status",
        parse_day("settlement_date").alias("due"),
        participant("trader_id").alias("trader"),
        participant("counterparty_id").alias("counterparty"),
    )
    a = legs.filter(F.col("matched_trade_ref") != F.col("trade_reference")).alias("a")
    b = legs.alias("b")
    pairs = a.join(b, F.col("a.matched_trade_ref") == F.col("b.trade_reference"), "left")
    missing = F.col("b.trade_reference").isNull()
    mutual = F.coalesce(F.col("b.matched_trade_ref") == F.col("a.trade_reference"), F.lit(False))
    # Legs that name each other meet twice; keep the row of the smaller reference.
    once = ~mutual | (F.col("a.trade_reference") < F.col("b.trade_reference"))

    def differs(c: str, d: str | None = None) -> Column:
        return F.coalesce(F.col(f"a.{c}") != F.col(f"b.{d or c}"), F.lit(False))

    def failed_and_settled(x: str, y: str) -> Column:
        return is_failure(f"{x}.trade_status") & F.coalesce(F.col(f"{y}.trade_status") == SETTLED_STATUS, F.lit(False))

    flags = [
        missing,
        ~missing & ~mutual,
        F.coalesce(F.col("a.settlement_type") == F.col("b.settlement_type"), F.lit(False)),
        *[differs(c) for c in ("security_id", "trade_quantity", "trade_price", "settlement_amount", "trade_currency", "due")],
        differs("trader", "counterparty") | differs("counterparty", "trader"),
        failed_and_settled("a", "b") | failed_and_settled("b", "a"),
    ]
    first, second = F.col("a.trade_reference"), F.col("a.matched_trade_ref")
    swap = ~missing & (second < first)
    return (
        pairs.filter(once)
        .select(
            F.when(swap, second).otherwise(first).alias("first_reference"),
            F.when(swap, first).otherwise(second).alias("second_reference"),
            *[flag.alias(name) for flag, name in zip(flags, LEG_FLAGS)],
        )
        .filter(" OR ".join(LEG_FLAGS))
    )


def sector_failure_rates(lt: DataFrame, master: DataFrame) -> DataFrame:
    """Failure rate by sector and size tier, as the reference feed had them on each trade's day.

    A version of a security holds from the UTC date of its ``updated_at`` until the
    next one. Trades are counted by security and day first, so a busy security
    joins its versions with one row per day.
    """
    start = F.to_date(F.to_utc_timestamp("updated_at", F.current_timezone())).alias("start")
    versions = master.groupBy("security_id", start).agg(F.max_by(F.struct("sector", "market_cap_tier"), "updated_at").alias("v"))
    versions = versions.select(
        F.col("security_id").alias("version_of"), "start", F.lead("start").over(Window.partitionBy("security_id").orderBy("start")).alias("end"), "v.*"
    )
    suspended = is_suspension("trade_status")
    daily = lt.filter(F.col("day").isNotNull()).groupBy("security_id", "day").agg(
        F.count(F.lit(1)).alias("trades"), F.count(suspended).alias("settled"), F.count_if(suspended == 1).alias("failures")
    )
    in_force = (F.col("security_id") == F.col("version_of")) & (F.col("day") >= F.col("start")) & (F.col("end").isNull() | (F.col("day") < F.col("end")))
    totals = daily.join(versions, in_force, "left").groupBy("sector", "market_cap_tier").agg(*[F.sum(c).alias(c) for c in ("trades", "settled", "failures")])
    return totals.withColumn("failure_rate", F.try_divide(F.col("failures").cast("double"), F.col("settled")))


def settlement_outlook(lt: DataFrame, sv: DataFrame, as_of: str) -> DataFrame:
    """Per due date from ``as_of`` on, participant and currency: pending trades, and what their scores say will fail."""
    pending = lt.withColumn("due_date", parse_day("settlement_date")).filter((F.col("trade_status") == OPEN_STATUS) & (F.col("due_date") >= F.lit(as_of).cast("date")))
    score, amount = F.col("suspension_probability"), F.col("settlement_amount")
    return (
        pending.join(sv.select("trade_reference", "suspension_probability"), "trade_reference", "left")
        .groupBy("due_date", "trader_id", "trade_currency")
        .agg(
            F.count(F.lit(1)).alias("pending_trades"),
            F.sum(amount).alias("pending_amount"),
            F.count_if(score.isNull()).alias("unscored_trades"),
            F.count_if(score >= 0.5).alias("flagged_trades"),
            F.coalesce(F.sum(score), F.lit(0.0)).alias("expected_failures"),
            F.coalesce(F.sum(score * amount), F.lit(0.0)).alias("expected_failed_amount"),
        )
    )


def suspension_duration(lt: DataFrame, as_of: str) -> DataFrame:
    """Per failure status, the share of suspensions still open after each number of days (Kaplan-Meier estimate).

    A suspension without a settlement by ``as_of`` counts for as long as it was seen.
    """
    end, due, settled = F.lit(as_of).cast("date"), parse_day("settlement_date"), parse_day("settled_date")
    late = lt.filter(is_failure("trade_status") & (due <= end)).select("trade_status", due.alias("due"), F.when(settled <= end, settled).alias("settled"))
    days = F.greatest(F.datediff(F.coalesce("settled", end), "due"), F.lit(0)).alias("days_late")
    lengths = late.groupBy("trade_status", days).agg(F.count(F.lit(1)).alias("n"), F.count("settled").alias("ended"))
    # From here on there is one row per status and length in days.
    of_status = Window.partitionBy("trade_status").orderBy("days_late")
    at_risk = F.sum("n").over(of_status.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    known = lengths.withColumn("at_risk", at_risk).filter("ended > 0")
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(of_status.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return known.select("trade_status", "days_late", "at_risk", "ended", share.alias("still_open_share"))
