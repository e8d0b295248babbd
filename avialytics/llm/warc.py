"""Web archives: writing captures as WARC records and assembling them again.

A capture is three records: the request, the response (or a revisit, when another capture
holds the same payload) and metadata.  Request and metadata name the response's record in
``WARC-Concurrent-To``; :func:`captures` joins them on it and gives one nested row each.

Archives are written through Spark's text writer, whose line separator is the blank line
that closes a WARC record, so they can be in any store that Spark writes to.  They are
gzip files of a bounded number of records.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from avialytics.operators.relational import broadcast_if_small

END = "\r\n"
_DATE = "2024-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, concurrent_to string, target_uri string, refers_to string, "
           "declared_digest string, payload_digest string, payload_bytes long, fields map<string,string>, "
           "payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(StringType())
def _digests(payload: pa.Array) -> pa.Array:
    return pa.array([payload_digest(text.as_py()) for text in payload.cast(pa.binary())], pa.string())


def _record(kind: str, record_id: Column, fields: list[tuple[str, Column | str]], block: Column) -> Column:
    """One WARC record without the blank line after it; fields whose value is null are left out."""
    lines = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", record_id), ("WARC-Date", F.lit(_DATE)), *fields,
             ("Content-Length", F.octet_length(block).cast("string"))]
    head = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(END))
            for name, value in lines]
    return F.concat(F.lit("WARC/1.1" + END), F.concat_ws("", *head), F.lit(END), block)


def _urn(kind: str, page: Column, row: Column) -> Column:
    """A record id of its own for every row, as a URN that also names the page."""
    return F.concat(F.lit(f"<urn:capture:{kind}:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"),
                    row.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, records_per_file: int = 3000) -> None:
    """Writes each row of ``pages`` (``page_id``, ``url``, ``html``) as a capture below ``folder``,
    which must not exist.

    The payload is the html in UTF-8, a null one empty.  Of equal payloads of at least
    ``min_revisit_bytes``, the one with the largest ``page_id`` is written as a response and the others
    as revisits that refer to it, without the payload.  A null url is written as an empty
    one, with line breaks percent-encoded.  Every row is written, also those without a ``page_id`` and those that
    repeat one; of rows that share the largest one, the last is the response.

    Rows are numbered where they are read.  ``pages`` is read twice and must give the same rows in the same
    partitions, as a stored table does.  Only digests and ids are shuffled; pages are not, unless there are too
    many different repeated payloads to broadcast their digests.
    """
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", url.alias("url"), html.alias("html"), F.monotonically_increasing_id().alias("row"),
                        _digests(html).alias("digest"))
    repeated = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                .agg(F.count(F.lit(1)).alias("captures"), F.max(F.struct("page_id", "row")).alias("latest"))
                .where("captures > 1").select("digest", "latest"))
    named = rows.join(broadcast_if_small(repeated), "digest", "left").withColumn("bytes", F.octet_length("html"))
    revisit = F.coalesce(F.col("latest.row") != F.col("row"), F.lit(False))

    own = F.col("page_id"), F.col("row")
    capture, target = _urn("response", *own), ("WARC-Target-URI", F.col("url"))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    http = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}")
    about = [target, ("WARC-Payload-Digest", digest), ("Content-Type", "application/http;msgtype=response")]
    response = _record("response", capture, about, F.concat(http, F.col("html")))
    repeat = _record("revisit", capture, [*about, ("WARC-Profile", IDENTICAL), (
        "WARC-Refers-To", _urn("response", F.col("latest.page_id"), F.col("latest.row")))], http)
    request = _record("request", _urn("request", *own), [
        target, ("WARC-Concurrent-To", capture), ("Content-Type", "application/http;msgtype=request")],
        F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{END}{END}")))
    metadata = _record("metadata", _urn("metadata", *own), [
        target, ("WARC-Concurrent-To", capture), ("Content-Type", "application/warc-fields")],
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(f"{END}payload-bytes: "),
                 F.col("bytes").cast("string"), F.lit(END)))
    records = named.select(F.explode(F.array(F.when(revisit, repeat).otherwise(response), request, metadata))
                           .alias("value"))
    (records.write.option("lineSep", END * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace")
            for name, _, value in pairs}


def parse_archive(content: bytes, name: str = "") -> Iterator[tuple]:
    """The records of one archive, plain or gzip, in the columns of ``RECORDS``.

    The archive is unpacked one record at a time.  Lengths are taken from ``Content-Length``, so payloads may hold
    anything, even record heads.  Where an archive is damaged, its rest can't be read; a last record of type
    ``damaged`` then has the archive's ``name`` as its target.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            head = []
            if not line.startswith(b"WARC/1."):
                raise ValueError("no record begins here")
            while (line := stream.readline()).strip():
                head.append(line)
            fields = _fields(b"".join(head))
            length = int(fields["content-length"])
            block, kind = stream.read(length), fields.get("warc-type")
            if len(block) < length:
                raise EOFError("the last record is cut short")
            own, payload = {}, block
            if fields.get("content-type", "").startswith("application/http"):
                http, _, payload = block.partition(b"\r\n\r\n")
                own = _fields(http)
            elif kind == "metadata":
                own = _fields(block)
            yield (fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-target-uri"),
                   fields.get("warc-refers-to"), fields.get("warc-payload-digest"), payload_digest(payload),
                   len(payload), list(own.items()), payload)
    except (EOFError, KeyError, OSError, ValueError, zlib.error):
        yield None, "damaged", None, name, None, None, None, None, [], None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text, kinds = pa.string(), {"payload_bytes": pa.int64(), "fields": pa.map_(pa.string(), pa.string()),
                                "payload": pa.binary()}
    names = [column.split()[0] for column in RECORDS.split(", ")]
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, held = [], 0
            for record in parse_archive(content.as_py(), path):
                rows.append(record)
                held += record[7] or 0
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kinds.get(name, text)) for name, column in zip(names, zip(*rows))], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kinds.get(name, text)) for name, column in zip(names, zip(*rows))], names)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, one row each.  A task holds one packed file, and tells of damaged ones
    by a record of type ``damaged``."""
    return (spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(_parse, RECORDS))


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: the response or revisit record and, nested, its request and
    metadata records (null where the archives have none).

    Several records of a kind for one capture count as the first by record id.  Request
    and metadata records whose capture is missing are left out.
    """
    def beside(kind: str, *columns: str) -> DataFrame:
        record = F.struct("record_id", *columns)
        return (records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
                .groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min_by(record, "record_id").alias(kind)))

    main = records.where(F.col("record_type").isin("response", "revisit")).drop("concurrent_to")
    return (main.join(beside("request", "target_uri", "payload"), "record_id", "left")
            .join(beside("metadata", "fields"), "record_id", "left"))
