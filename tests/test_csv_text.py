"""CSV files for download: texts stay as they are, and an export is one sorted file."""

import csv
import datetime

from pyspark.sql import functions as F

from settlewatch.operators.reports import EXPORT_DISPLAY_NAMES, export_detail_csv
from settlewatch.sources.tables import EXACT_CSV


def test_edge_spaces_survive(spark, tmp_path):
    rows = [(" bp1", "ok "), ("BP2", " x y ")]
    df = spark.createDataFrame(rows, "trader_id string, trade_status string")
    df.coalesce(1).write.options(**EXACT_CSV).csv(str(tmp_path / "out"))
    assert sorted(map(tuple, spark.read.schema(df.schema).options(**EXACT_CSV).csv(str(tmp_path / "out")).collect())) == sorted(rows)


def test_export_is_one_sorted_file_named_by_its_dates(spark, tmp_path):
    other = {c: F.lit(None).cast("string") for c in EXPORT_DISPLAY_NAMES}
    rows = spark.range(500).select(*[x.alias(c) for c, x in (other | {"trade_reference": F.format_string('T%03d, "x"', "id"), "suspension_probability": F.col("id") % 7 / 8}).items()])
    detail = rows.repartition(6).orderBy(F.col("suspension_probability").desc_nulls_last(), "trade_reference")
    path = export_detail_csv(detail, f"file://{tmp_path}/out", datetime.date(2025, 1, 2), "2025-02-03")
    file = tmp_path / "out/high_risk_detail_2025-01-02_2025-02-03.csv"
    assert path == f"file:{file}" and [p.name for p in file.parent.iterdir() if p.suffix == ".csv"] == [file.name]
    with file.open(newline="") as lines:
        header, *got = csv.reader(lines, escapechar="\\", doublequote=False)
    assert header == list(EXPORT_DISPLAY_NAMES.values())
    at = header.index("Risk Score")
    assert [(r[0], float(r[at])) for r in got] == [(r["trade_reference"], r["suspension_probability"]) for r in detail.collect()]
