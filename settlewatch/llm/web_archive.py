"""Archive web pages as WARC records, storing equal payloads once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.llm.common import broadcast_if_small, cut
from settlewatch.llm.warc import WarcDataSource

#: Smaller payloads are always stored; a reference would save nothing.
LEAST_BYTES = 100
PAGE = "urn:page:"


def write_pages(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) to ``path``: a response record each, or a revisit of the first page with that payload.

    A null html is an empty payload; repeated rows are all written; a page without an id
    is a response under a random record id.
    """
    pages.sparkSession.dataSource.register(WarcDataSource)
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digested = payloads.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.length("payload").cast("long"))
    narrow = cut(digested.filter((F.col("bytes") >= LEAST_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest"))
    firsts = narrow.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last").drop("last")
    revisits = cut(narrow.join(firsts, "digest").filter("page_id > first").select("page_id", F.col("digest").alias("same"), "first").distinct())
    joined = digested.join(broadcast_if_small(revisits), [F.col("digest") == F.col("same"), digested["page_id"] == revisits["page_id"]], "left")
    again = F.col("first").isNotNull()
    joined.select(
        F.coalesce(F.concat(F.lit(f"<{PAGE}"), digested["page_id"], F.lit(">")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("warc_date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(again, F.concat(F.lit(f"<{PAGE}"), "first", F.lit(">"))).alias("refers_to"),
        F.col("bytes").alias("payload_length"),
        F.when(~again, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_number(urn) -> F.Column:
    """The page_id in a record id; null if it has none."""
    return F.regexp_extract(urn, rf"^<{PAGE}(-?\d+)>$", 1).try_cast("long")
