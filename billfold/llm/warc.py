"""Web archives: pages written as WARC records, an index of them, and reads of selected records.

Archives are text files whose lines end as WARC records do, so Spark writes
them like any table: whole, on any file system, and again if an executor is lost.
The index is built before anything else is read: going from header to header, it
notes the place, length, address and digest of every record. Readers take any
part of the index, sort it by place, and join neighbouring records into one byte
range.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.frames import saved
from billfold.operators.skew import join_hot
from billfold.sinks.fs import refuse_existing

#: Pages with copies (a digest and a number each) sent to every executor at most; more are joined by a shuffle.
COPIED_SENT = 200_000
#: Payloads of fewer bytes are written again rather than referred to.
LEAST_REVISITED = 1000
#: Records at most so many bytes apart are read at once, in ranges of at most RANGE_BYTES (or one record).
GAP_BYTES = 64 << 10
RANGE_BYTES = 8 << 20
#: Index rows that a task hands on at once.
INDEX_ROWS = 10_000
#: Archive bytes that one task reads.
TASK_BYTES = 128 << 20
_EOL = "\r\n"
_END = 2 * _EOL
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "id long, url string, digest string, file string, offset long, length long"
_RECORDS = "id long, url string, type string, digest string, refers_to long, payload_bytes long, payload binary"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line ends within a value are percent-coded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_EOL)), F.lit(""))


def _page_id(value: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))


def _records(pages: DataFrame, date: str) -> DataFrame:
    """(record): the records of ``pages`` (id, url, html), but for the line ends after each."""
    rows = pages.select("id", "url", "html", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    first = saved(
        rows.where(F.col("size") >= LEAST_REVISITED).groupBy("digest")
        .agg(F.max("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    )
    if first.limit(COPIED_SENT + 1).count() <= COPIED_SENT:
        known = rows.join(F.broadcast(first), "digest", "left")  # page texts stay where they are
    else:
        known = join_hot(rows, first, "digest", "copies", F.xxhash64("id", "url"))
    refers_to = F.when(F.col("id") < F.col("first"), F.col("first"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}"),
        _field("Content-Length", F.col("size")), F.lit(_EOL))
    is_revisit = refers_to.isNotNull()
    size = F.when(is_revisit, 0).otherwise(F.col("size"))
    head = F.concat(
        F.lit(f"WARC/1.1{_EOL}"),
        _field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page_id(F.col("id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Refers-To", F.when(is_revisit, _page_id(refers_to))),
        _field("WARC-Profile", F.when(is_revisit, F.lit(_PROFILE))),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", F.octet_length(http) + size),
        F.lit(_EOL), http)
    return known.select(F.concat(head, F.when(is_revisit, "").otherwise(F.col("html"))).alias("record"))


def write_archives(
    pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
    date: str = "2026-01-01T00:00:00Z",
) -> None:
    """Write one record for each row of ``pages`` to ``folder``, and the index of the records.

    Of equal pages of LEAST_REVISITED bytes or more, that with the greatest id
    is written whole (a ``response``, as are smaller pages) and the others refer to it
    (``revisit``). Rows that share the greatest id are all written whole, and so
    are rows without an id. Null pages count as empty; a null address is left
    out. Other columns are not archived. No rows make no archives and an
    empty index. ``date`` is the time of capture; an existing folder is refused.

    Layout: ``records`` holds the archives, ``index`` the index.
    """
    spark = pages.sparkSession
    refuse_existing(spark, folder)
    rows = pages.select(
        F.col(id).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("html"))
    _records(rows, date).write.option("lineSep", _END).text(f"{folder}/records")
    files = spark.read.format("binaryFile").load(f"{folder}/records").select("path", "length")
    tasks = max(files.count(), 1)
    files.repartition(tasks, "path").mapInPandas(_find_records, _INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(id, url, digest, file, offset, length) of every record that :func:`write_archives` wrote to ``folder``."""
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def _open(file: str) -> NativeFile:
    """An archive by the path that Spark gives it, which for local files has a scheme but no host."""
    path = file.removeprefix("file:")
    system, path = FileSystem.from_uri("/" + path.lstrip("/") if path != file or path.startswith("/") else path)
    return system.open_input_file(path)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split(_EOL)[1:])


def _number(page_id: str | None) -> int | None:
    digits = (page_id or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def _find_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The index rows of whole archives. Texts of large records are passed over unread."""
    end = _END.encode()
    for files in batches:
        for file, size in zip(files["path"], files["length"], strict=True):
            rows, at, data, start = [], 0, b"", 0
            with _open(file) as source:
                while at < size:
                    stop = data.find(end, at - start) if at - start < len(data) else -1
                    wanted = RANGE_BYTES
                    while stop < 0:
                        data, start = source.read_at(wanted, at), at
                        stop, wanted = data.find(end), 2 * wanted
                    fields = _fields(data[at - start: stop])
                    length = start + stop - at + int(fields["Content-Length"]) + 2 * len(end)
                    rows.append((_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"),
                                 fields["WARC-Payload-Digest"].removeprefix("sha1:"), file, at, length))
                    at += length
                    if len(rows) >= INDEX_ROWS or at >= size:
                        yield pd.DataFrame(rows, columns=_names(_INDEX)).astype({"id": "Int64"})
                        rows = []


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _ranges(places: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Cut sorted places of one file into those to be read at once."""
    first, start, end = 0, None, None
    for i, (offset, length) in enumerate(zip(places["offset"], places["length"], strict=True)):
        if start is not None and (offset - end > GAP_BYTES or offset + length - start > RANGE_BYTES):
            yield places[first:i]
            first, start = i, None
        start, end = offset if start is None else start, offset + length
    yield places[first:]


def parse_record(record: bytes) -> tuple:
    """(id, url, type, digest, refers_to, payload_bytes, payload) of one record; a revisit has no payload."""
    head, _, block = record.partition(_END.encode())
    fields = _fields(head)
    http, _, payload = block[: int(fields["Content-Length"])].partition(_END.encode())
    sizes = [int(line[16:]) for line in http.decode().split(_EOL) if line.startswith("Content-Length: ")]

    kind = fields["WARC-Type"]
    return (_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), _number(fields.get("WARC-Refers-To")), sizes[0],
            payload if kind == "response" else None)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for places in batches:
        for file, in_file in places.groupby("file", sort=False):
            with _open(file) as source:
                for part in _ranges(in_file):
                    start = int(part["offset"].iloc[0])
                    end = int(part["offset"].iloc[-1] + part["length"].iloc[-1])
                    data = source.read_at(end - start, start)
                    rows = [parse_record(data[a - start: a - start + n]) for a, n in zip(part["offset"], part["length"], strict=True)]
                    yield pd.DataFrame(rows, columns=_names(_RECORDS)).astype({"id": "Int64", "refers_to": "Int64"})


def read_records(places: DataFrame) -> DataFrame:
    """The records at ``places``, any rows of an index: (id, url, type, digest, refers_to, payload_bytes, payload).

    ``payload_bytes`` and ``digest`` tell of the whole page, also for a revisit,
    whose own ``payload`` is null. Equal places give equal records; none give none.
    """
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(size // TASK_BYTES + 1, places.sparkSession.sparkContext.defaultParallelism)
    stretch = F.floor(F.col("offset") / (TASK_BYTES // 8))
    return (
        places.select("file", "offset", "length").repartition(tasks, "file", stretch)
        .sortWithinPartitions("file", "offset").mapInPandas(_read, _RECORDS)
    )
