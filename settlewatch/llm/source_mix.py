"""Mix document sources to target weights by Pareto order sampling.

``source_targets`` shares out the words of the mix; ``mix_sources`` meets each
share in two steps. A source whose target is ``r`` times its size first gives
every document ``floor(r)`` certain copies. The rest ``p = r - floor(r)`` is
drawn: documents are ranked by random odds over inclusion odds,
``u / (1 - u) / (p / (1 - p))``, and taken in that order until the source has
its words. A ``preference`` multiplies a document's inclusion odds, so documents
of one source can have unequal chances. The random number is a hash of the
document's id: reruns and retried tasks agree.

Defined cases: a null or empty text has size 0 and is never drawn; a null
source is a source of its own; repeated rows are drawn in turn like other ties;
an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.functions.ranking import running_sum
from settlewatch.llm.common import broadcast_if_small, cut

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """source, source_size, target of each source of ``sizes`` (source, size).

    Sources in code-point order, null last, have ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source; the
    excess goes to the others by weight. With sources in order of their limit
    per weight, the limited ones come first, and each can be told from what the
    sources before it take.
    """
    everything = Window.partitionBy(F.lit(0))  # one row per source
    ordered = everything.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(most))
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("w", w).withColumn("limit", limit)
    by_limit = everything.orderBy(F.col("limit") / F.col("w"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    from_here = F.sum("w").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / from_here
    filled = sources.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("w"))
    common = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("w"), F.col("level")))).over(everything)["level"]
    return filled.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(common * F.col("w")).alias("target"))


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds; null if the document is not drawn for."""
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    drawn = (F.col("p") > 0) & (F.col("size") > 0)
    return F.when(drawn, F.struct((u / (1 - u) * (1 - F.col("p")) / (F.col("p") * F.col("preference"))).alias("odds"), "doc_id", "size"))


def source_plan(sizes: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """How each source of ``sizes`` (doc_id, source, size, preference) meets its target.

    of (the source), source_size, target, sure (copies of every document), p (chance
    of one more), last (rank of the last document that gets one more).
    """
    targets = source_targets(sizes, weights, share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = cut(targets.withColumn("sure", F.floor(ratio).cast("long")).withColumn("p", ratio - F.col("sure")).withColumnRenamed("source", "of"))
    each = sizes.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("of")))
    drawn = each.withColumn("rank", _rank(seed)).filter("rank is not null").select("of", "rank", "size", (F.col("target") - F.col("sure") * F.col("source_size")).alias("wanted"))
    ranked = running_sum(drawn, ["of"], [F.col("rank")], "size", "before")
    # A document is taken if that brings the source nearer to its target. Once one is not, no later one is.
    last = ranked.filter(F.col("before") + F.col("size") / 2 <= F.col("wanted")).groupBy("of").agg(F.max("rank").alias("last"))
    return cut(sources.join(last.withColumnRenamed("of", "drawn"), F.col("of").eqNullSafe(F.col("drawn")), "left").drop("drawn"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, preference: Column | None = None, seed: int = 0, out: str = "mix") -> DataFrame:
    """``docs`` (doc_id, text, source) with the column ``out``: size, source_size, target and copies of each row.

    A column of that name that ``docs`` already has is replaced.

    Texts are not shuffled: a row's copies follow from its own rank and its source's plan.
    """
    odds = F.coalesce(preference.cast("double"), F.lit(1.0)) if preference is not None else F.lit(1.0)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != out.lower()]).alias("row")
    own = docs.select(row, "doc_id", "source", word_count(F.col("text")).alias("size"), odds.alias("preference"))
    plan = source_plan(cut(own.drop("row")), weights, share, most, seed)
    each = own.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("of")))
    extra = F.coalesce(_rank(seed) <= F.col("last"), F.lit(False)).cast("long")
    return each.select("row.*", F.struct("size", "source_size", "target", (F.col("sure") + extra).alias("copies")).alias(out))


def repeated(mixed: DataFrame, mix: str = "mix") -> DataFrame:
    """The rows of a mix, each as often as it has copies in the column ``mix``, which goes."""
    times = F.explode(F.array_repeat(F.lit(0), F.col(f"{mix}.copies").cast("int")))
    return mixed.select(*(F.col(f"`{c}`") for c in mixed.columns if c != mix), times.alias(mix)).drop(mix)
