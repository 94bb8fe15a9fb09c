"""Trade files come back as they were delivered. The odd texts are made up for the test."""

import datetime

import pytest

from settlewatch.sources.trade_csv import CSV_COLUMNS, import_trade_csv, read_trade_csv

NAMES = list(CSV_COLUMNS.values())


def write(path, rows, names=NAMES, end="\n"):
    quoted = lambda v: "" if v is None else '"' + str(v).replace('"', '""') + '"'
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(",".join(map(quoted, r)) + end for r in [names, *rows]).encode())


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_every_text_comes_back(spark, tmp_path, end):
    texts = [' "a, b"\n', "line\r\nbreak ", "\\", 'x\\"', "001", " ", "'", "é;|", '"']
    rows = [[f"T{i}", "2025-01-31", "15:00:00", t, t, None, t, t * 3, "XRVP", "1234567.89", "0.1", "7", "1e3"] for i, t in enumerate(texts)]
    write(tmp_path / "in" / "a.csv", rows, end=end)
    got = {r[0]: tuple(r) for r in read_trade_csv(spark, str(tmp_path / "in")).collect()}
    for i, t in enumerate(texts):
        assert got[f"T{i}"] == (f"T{i}", datetime.date(2025, 1, 31), "15:00:00", t, t, None, t, t * 3, "XRVP", 1234567.89, 0.1, 7, 1000.0)


def test_columns_go_by_name_and_bad_values_are_null(spark, tmp_path):
    names = ["more", *reversed(NAMES), "again"]
    row = dict.fromkeys(NAMES, "") | {"TRADEREFERENCE": "T1", "TRADEDATE": "2025-02-30", "TRADEQUANTITY": "many"}
    write(tmp_path / "in" / "a.csv", [["x", *[row[n] for n in reversed(NAMES)], "y"]] * 2, names)
    out = import_trade_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [tuple(r) for r in out.collect()] == [("T1", *[None] * 12)] * 2
    assert tuple(spark.read.parquet(str(tmp_path / "out/report")).first()) == (2, None, None)


def test_headers_that_lack_columns_or_differ_are_refused(spark, tmp_path):
    write(tmp_path / "in" / "a.csv", [], NAMES[2:])
    with pytest.raises(ValueError, match="TRADEDATE, TRADEREFERENCE"):
        read_trade_csv(spark, str(tmp_path / "in"))
    write(tmp_path / "two" / "a.csv", [["1"] * 13])
    write(tmp_path / "two" / "b.csv", [["1"] * 13], NAMES[::-1])
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_trade_csv(spark, str(tmp_path / "two")).collect()
