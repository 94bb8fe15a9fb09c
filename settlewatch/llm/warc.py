"""Web archives (WARC 1.1) as a Spark data source.

Reading plans one or more whole files per task. Of each record the headers are
read first; filters on the header columns (type, address, ids, digest) are
checked there, and the payload of a record that fails them, or of every record
with the option ``payload=false``, is passed over without being decoded.
Filters reach the source if ``spark.sql.python.filterPushdown.enabled`` is on.

Writing makes one file per task, with each record its own gzip member. A list of
the finished files is written last, so a reader never sees what failed or
repeated tasks have left.

Defined cases: a null address is left out; a null payload is written as an
empty one; a record without payload headers has payload length null.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage

HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "warc_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
#: Each write leaves a list of its files under a name that begins so.
FINISHED = "_finished"
#: Files are joined into one task up to this many bytes.
TASK_BYTES = 128 << 20
BATCH_BYTES = 8 << 20


def _safe(value: str) -> str:
    """A header value in one line of ASCII."""
    return quote(value, safe="%/:=&?~#+!$,;'@()*[]<>-._ ")


def record_bytes(row: dict) -> bytes:
    """One record; the payload stands behind the headers of the HTTP response, which a revisit has alone."""
    payload = row.get("payload") or b""
    revisit = row["record_type"] == "revisit"
    length = row["payload_length"] if revisit and row.get("payload_length") is not None else len(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + (b"" if revisit else payload)
    head = [f"{name}: {_safe(row[column])}" for column, name in HEADERS.items() if row.get(column) is not None]
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(["WARC/1.1", *head, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _header_lines(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Headers up to the empty line, by lower-case name, and how many bytes they took."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def read_records(stream: io.BufferedIOBase, wanted, payload: bool) -> Iterator[dict]:
    """Records whose headers pass ``wanted``; the payloads of others are not decoded."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # empty lines between records
        head, _ = _header_lines(stream)
        row = {column: head.get(name.lower()) for column, name in HEADERS.items()}
        left = int(head.get("content-length", 0))
        if wanted(row):
            row |= {"payload_length": None, "payload": None}
            if head.get("content-type", "").startswith("application/http"):
                http, size = _header_lines(stream)
                left -= size
                row["payload_length"] = int(http["content-length"]) if "content-length" in http else left
            if payload and row["record_type"] != "revisit":
                row["payload"] = stream.read(left)
                left = 0
            yield row
        stream.seek(left, io.SEEK_CUR)


@dataclass
class _Files(InputPartition):
    paths: list[str] = field(default_factory=list)

    def __init__(self, paths: list[str]) -> None:
        self.paths = paths


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


def _passes(row: dict, filters: list[Filter]) -> bool:
    for f in filters:
        value = row[f.attribute[0]]
        if value is None or isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value or isinstance(f, StringStartsWith) and not value.startswith(f.value):
            return False
    return True


class WarcReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.path, self.payload, self.filters = options["path"], options.get("payload", "true").lower() != "false", []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | IsNotNull | StringStartsWith) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = {i.base_name: i for i in store.get_file_info(fs.FileSelector(path)) if i.is_file}
        lists = [n for n in found if n.startswith(FINISHED)]
        names = [] if lists else [n for n in found if n.endswith((".warc", ".warc.gz"))]
        for name in lists:
            with store.open_input_file(f"{path}/{name}") as f:
                names += json.loads(f.read())
        tasks, room = [], 0
        for name in sorted(names):
            if found[name].size > room:
                tasks.append([])
                room = TASK_BYTES
            tasks[-1].append(f"{path}/{name}")
            room -= found[name].size
        return [_Files(t) for t in tasks] or [_Files([])]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                plain = io.BufferedReader(raw, 1 << 20)
                stream = io.BufferedReader(gzip.GzipFile(fileobj=plain), 1 << 18) if path.endswith(".gz") else plain
                for row in read_records(stream, lambda r: _passes(r, self.filters), self.payload):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 200
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARROW)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, ARROW)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict) -> None:
        self.path = options["path"]

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for i in range(batch.num_rows):
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(gzip.compress(record_bytes(batch.slice(i, 1).to_pylist()[0]), 4, mtime=0))
        if out:
            out.close()
        return _Written(name if out else None)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{FINISHED}-{uuid.uuid4().hex}.json") as f:
            f.write(json.dumps(sorted(m.name for m in messages if m and m.name)).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Files of an unfinished write are not listed, so nothing reads them."""


ARROW = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_length", pa.int64()), ("payload", pa.binary())])


class WarcDataSource(DataSource):
    """``spark.dataSource.register(WarcDataSource)``, then the format is ``warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("an archive is written to a new folder; use mode append")
        return WarcWriter(dict(self.options))
