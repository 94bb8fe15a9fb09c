"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.session import new_run_dir, shared_dir

#: Tables of at most this many narrow rows (some tens of MB) may be broadcast.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder; later uses read that copy, on any executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written narrow table for broadcast if it has few rows; else leave the join to a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def learning_sample(labels: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows outside the held-out quarter, spread by a hash of ``key``, so that reruns agree."""
    usable = labels.filter(F.col(key).isNotNull() & ~held_out(F.col(key)))
    return usable.orderBy(F.xxhash64(F.col(key), F.lit(7)), key).limit(rows)


#: What a Python worker keeps from one task to the next.
_kept: dict = {}


def kept(key: str, make: Callable):
    """The result of ``make``, made anew only if this worker's last task kept another."""
    if key not in _kept:
        free_kept()
        _kept[key] = make()
    return _kept[key]


def free_kept() -> None:
    """Give the memory of earlier work back; tasks that keep nothing themselves begin with this."""
    _kept.clear()


def text_udf(returns: str, make: Callable[[], Callable[[pa.Array], pa.Array]], keeps: bool = False):
    """An Arrow function of one column; ``make`` prepares it once per task. ``keeps``: whether it uses ``kept``."""

    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not keeps:
            free_kept()
        work = make()
        for batch in batches:
            yield work(batch)

    return apply


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared one, and read from there."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
