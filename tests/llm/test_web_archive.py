import gzip
import hashlib
import io

from pyspark.sql import functions as F

from settlewatch.llm import warc, web_archive

ROW = {c: None for c in (*warc.HEADERS, "payload_length", "payload")}


def test_records_round_trip_and_unwanted_payloads_are_not_read():
    rows = [
        ROW | {"record_id": "<a:1>", "record_type": "response", "target_uri": "http://x/\r\nWARC-Type: bad é", "payload": b"WARC/1.1\r\n\r\nbody\r\n\r\n" * 3},
        ROW | {"record_id": "<a:2>", "record_type": "revisit", "refers_to": "<a:1>", "payload_digest": "sha256:0", "payload_length": 7},
        ROW | {"record_id": "<a:3>", "record_type": "response", "payload": None},
    ]
    stream = io.BytesIO(b"".join(map(warc.record_bytes, rows)))
    got = list(warc.read_records(stream, lambda r: True, True))
    assert [r["record_id"] for r in got] == ["<a:1>", "<a:2>", "<a:3>"]
    assert got[0]["payload"] == rows[0]["payload"] and "\n" not in got[0]["target_uri"] and got[0]["record_type"] == "response"
    assert (got[1]["payload"], got[1]["payload_length"], got[1]["refers_to"]) == (None, 7, "<a:1>")
    assert (got[2]["payload"], got[2]["payload_length"]) == (b"", 0)
    stream.seek(0)
    sizes = []
    read = stream.read
    stream.read = lambda n=-1: sizes.append(n) or read(n)
    assert [r["record_id"] for r in warc.read_records(stream, lambda r: r["record_type"] == "revisit", True)] == ["<a:2>"] and not sizes


def pages(spark):
    long, short = "<p>é" * 60, "tiny"
    rows = [(5, "http://a", long, "x"), (3, "http://b", long, "x"), (9, None, long, "x"), (4, "http://c", short, "x"), (6, "http://d", short, "x"), (7, "u", None, "x"), (8, "u", "", "x"), (None, "u", long, "x")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_equal_pages_are_stored_once(spark, tmp_path):
    path = f"file://{tmp_path}/w"
    web_archive.write_pages(pages(spark), path)
    got = {web: r for r in web_archive.read_archive(spark, path).withColumn("id", web_archive.page_number(F.col("record_id"))).collect() for web in [r["id"]]}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        3: ("response", None), 5: ("revisit", "<urn:page:3>"), 9: ("revisit", "<urn:page:3>"), 4: ("response", None), 6: ("response", None), 7: ("response", None), 8: ("response", None), None: ("response", None),
    }
    long = ("<p>é" * 60).encode()
    assert bytes(got[3]["payload"]) == long and got[5]["payload"] is None and got[5]["payload_length"] == len(long)
    assert got[9]["payload_digest"] == "sha256:" + hashlib.sha256(long).hexdigest() and got[9]["target_uri"] is None
    web_archive.write_pages(pages(spark).limit(0), path + "-none")
    assert web_archive.read_archive(spark, path + "-none").count() == 0


def test_pages_without_an_id_are_all_archived(spark, tmp_path):
    html = "<p>text</p>" * 20
    write = spark.createDataFrame([(None, "http://a", html), (None, "http://b", html), (1, "http://c", html)], "page_id long, url string, html string")
    web_archive.write_pages(write, f"file://{tmp_path}/w")
    got = web_archive.read_archive(spark, f"file://{tmp_path}/w").withColumn("id", web_archive.page_number(F.col("record_id"))).collect()
    assert sorted((r["target_uri"], r["id"], bytes(r["payload"]).decode()) for r in got) == [("http://a", None, html), ("http://b", None, html), ("http://c", 1, html)]
    assert len({r["record_id"] for r in got}) == 3


def test_filters_reach_the_source(spark, tmp_path):
    path = f"file://{tmp_path}/w"
    web_archive.write_pages(pages(spark), path)
    found = web_archive.read_archive(spark, path).filter((F.col("record_type") == "revisit") & F.col("target_uri").startswith("http://a"))
    assert [r["record_id"] for r in found.collect()] == ["<urn:page:5>"]
    reader = warc.WarcReader({"path": path})
    kept = list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_length",), 3)]))
    assert len(kept) == 1 and len([r for p in reader.partitions() for b in reader.read(p) for r in b.to_pylist()]) == 2
    assert {r["payload"] for r in web_archive.read_archive(spark, path, payload=False).collect()} == {None}


def test_plain_and_foreign_archives(spark, tmp_path):
    record = warc.record_bytes(ROW | {"record_id": "<a:1>", "record_type": "response", "payload": b"x" * 9})
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(info + record)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(record))
    got = web_archive.read_archive(spark, f"file://{tmp_path}").collect()
    assert sorted((r["record_type"], r["payload_length"], bytes(r["payload"])) for r in got if r["record_type"] == "response") == [("response", 9, b"x" * 9)] * 2
    assert [r["payload_length"] for r in got if r["record_type"] == "warcinfo"] == [None, None]


def test_corpus(spark, data_root):
    from settlewatch.llm.jobs import page_archive

    base = f"{data_root}/sf0.001"
    rows = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    first = {}
    for i in sorted(rows):
        first.setdefault(rows[i], i)
    for r in page_archive(spark, base).collect():
        html = rows.pop(r["page_id"])
        again = len(html) >= 100 and first[html] != r["page_id"]
        want = (len(html), hashlib.sha256(html).hexdigest(), "revisit" if again else "response", first[html] if again else None)
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == want
    assert not rows


def test_a_second_write_adds_to_the_first(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "<p>" * 50 + str(i)) for i in range(3)], "page_id long, url string, html string")
    for part in (pages.filter("page_id < 2"), pages.filter("page_id = 2")):
        web_archive.write_pages(part, str(tmp_path / "a"))
    records = web_archive.read_archive(spark, str(tmp_path / "a")).filter("record_type = 'response'")
    assert sorted(r[0] for r in records.select(web_archive.page_number(records["record_id"])).collect()) == [0, 1, 2]
