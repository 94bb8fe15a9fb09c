"""How well the scores of each model version foretold what happened to the trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.columns import is_failure, is_suspension, month_text, parse_day, threshold_decision

CALIBRATION_BINS = 10
THRESHOLDS_PCT = range(5, 100, 5)


def outcomes(lt: DataFrame) -> DataFrame:
    """``(trade_reference, failed)`` of the trades with a final status: 1 failure, 0 settled."""
    return lt.select("trade_reference", is_suspension("trade_status").alias("failed")).filter(F.col("failed").isNotNull())


def judged_scores(predictions: DataFrame, lt: DataFrame) -> DataFrame:
    """Every valid score of every model version with the outcome of its trade; repeated rows count once."""
    p = F.col("suspension_probability")
    valid = predictions.distinct().filter(F.col("model_version").isNotNull() & p.between(0, 1))
    return valid.select("trade_reference", "model_version", p.alias("score")).join(outcomes(lt), "trade_reference")


def _thresholds_reached(score, thresholds):
    """How many of the ascending ``thresholds`` the score is at or above."""
    return sum(((score >= F.lit(t)).cast("int") for t in thresholds), F.lit(0))


def score_calibration(judged: DataFrame) -> DataFrame:
    """Mean score and failure rate in ten score bins of each model version, empty bins included."""
    starts = [b / CALIBRATION_BINS for b in range(CALIBRATION_BINS)]
    per_bin = (
        judged.groupBy("model_version", _thresholds_reached(F.col("score"), starts[1:]).alias("bin"))
        .agg(F.count(F.lit(1)).alias("scores"), F.sum("failed").alias("failures"), F.avg("score").alias("mean_score"))
    )
    # At most ten entries per version.
    by_version = per_bin.groupBy("model_version").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", F.struct("scores", "failures", "mean_score")))).alias("bins")
    )
    row = F.try_element_at("bins", F.col("bin"))
    return by_version.select("model_version", "bins", F.explode(F.sequence(F.lit(0), F.lit(CALIBRATION_BINS - 1))).alias("bin")).select(
        "model_version",
        "bin",
        (F.col("bin") / CALIBRATION_BINS).alias("bin_start"),
        F.coalesce(row["scores"], F.lit(0)).cast("bigint").alias("scores"),
        F.coalesce(row["failures"], F.lit(0)).cast("bigint").alias("failures"),
        row["mean_score"].alias("mean_score"),
        F.try_divide(row["failures"].cast("double"), row["scores"]).alias("observed_rate"),
    )


def threshold_tradeoff(judged: DataFrame) -> DataFrame:
    """Failures caught and false alarms of each model version at thresholds of 5 % to 95 %."""
    reached = _thresholds_reached(F.col("score"), [pct / 100 for pct in THRESHOLDS_PCT])
    steps = judged.groupBy("model_version", reached.alias("reached")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("failed").alias("failed")
    )
    thresholds = F.array(*[F.lit(pct) for pct in THRESHOLDS_PCT])
    flagged = F.col("reached") > F.col("step")
    counts = (
        steps.select("*", F.posexplode(thresholds).alias("step", "threshold_pct"))
        .groupBy("model_version", "threshold_pct")
        .agg(
            F.sum(F.when(flagged, F.col("rows")).otherwise(0)).alias("flagged"),
            F.sum(F.when(flagged, F.col("failed")).otherwise(0)).alias("caught"),
            F.sum(F.when(flagged, 0).otherwise(F.col("failed"))).alias("missed"),
        )
    )

    def share(part: str, whole: Column) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), whole), F.lit(0.0))

    return counts.select(
        "model_version", "threshold_pct", "flagged", "caught", "missed",
        (F.col("flagged") - F.col("caught")).alias("false_alarms"),
        share("caught", F.col("caught") + F.col("missed")).alias("recall"),
        share("caught", F.col("flagged")).alias("precision"),
    )


def version_pairs(predictions: DataFrame, lt: DataFrame) -> DataFrame:
    """Two model versions at a time, compared on the finished trades that both scored (their latest scores)."""
    scored = predictions.filter(F.col("model_version").isNotNull() & F.col("suspension_probability").isNotNull())
    latest = scored.groupBy("trade_reference", "model_version").agg(F.max_by("suspension_probability", "predicted_at").alias("p"))
    judged = latest.join(outcomes(lt), "trade_reference")
    right = threshold_decision("p") == F.col("failed")
    judged = judged.select("trade_reference", "failed", F.struct("model_version", right.alias("right"), F.pow(F.col("p") - F.col("failed"), 2).alias("error")).alias("s"))
    a = judged.withColumnRenamed("s", "a")
    b = judged.select("trade_reference", F.col("s").alias("b"))
    pairs = a.join(b, "trade_reference").filter(F.col("a.model_version") < F.col("b.model_version"))
    a_right, b_right = F.col("a.right"), F.col("b.right")
    return pairs.groupBy(F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("failed").alias("failures"),
        F.count_if(a_right & b_right).alias("both_right"),
        F.count_if(a_right & ~b_right).alias("only_a_right"),
        F.count_if(~a_right & b_right).alias("only_b_right"),
        F.count_if(~a_right & ~b_right).alias("both_wrong"),
        F.avg("a.error").alias("squared_error_a"),
        F.avg("b.error").alias("squared_error_b"),
    )


def early_warnings(predictions: DataFrame, lt: DataFrame) -> DataFrame:
    """Failed trades flagged before their due day, by month and settlement cycle, and how many days ahead."""
    flags = predictions.filter(F.col("suspension_predicted") == 1).groupBy("trade_reference").agg(F.min("predicted_at").alias("first"))
    # The UTC date, whatever the session's time zone.
    flag_day = F.date_from_unix_date(F.floor(F.unix_seconds("first") / 86400).cast("int"))
    failed = lt.filter(is_failure("trade_status")).select("trade_reference", "settlement_cycle", parse_day("settlement_date").alias("due"))
    lead = F.date_diff(F.col("due"), F.col("flag_day"))
    in_time = F.coalesce(lead > 0, F.lit(False))
    return (
        failed.filter(F.col("due").isNotNull())
        .join(flags.select("trade_reference", flag_day.alias("flag_day")), "trade_reference", "left")
        .groupBy(month_text("due").alias("due_month"), "settlement_cycle")
        .agg(
            F.count(F.lit(1)).alias("suspensions"),
            F.count_if(in_time).alias("flagged_in_time"),
            F.count_if(lead <= 0).alias("flagged_late"),
            F.count_if(F.col("flag_day").isNull()).alias("missed"),
            (F.count_if(in_time) / F.count(F.lit(1))).alias("in_time_share"),
            F.avg(F.when(in_time, lead)).alias("mean_lead_days"),
        )
    )
