"""Web archives: writing pages as WARC records, reading archives back, and
assembling each capture from its records.

A capture is a request, a response (or a revisit, where an earlier or later
capture holds the same payload) and a metadata record, tied together by
concurrent-to identifiers. Archives are gzip files of WARC 1.1 records. Spark's
text source reads and writes them, so any store that Spark reaches will do, and
a failed task's files are never seen. Reading streams through each file; only
one record is in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import Batches, map_batches, with_group

END = "\r\n\r\n"
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORDS = ("record_id string, record_type string, target_uri string, date string, "
            "concurrent_to string, refers_to string, payload_digest string, "
            "payload_bytes long, block binary")


def with_digest(rows: DataFrame, sha1: str, name: str) -> DataFrame:
    """Adds a column of hexadecimal SHA-1 digests in bare upper-case base 32."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(sha1, i * 5 + 1, 5), 16, 2), 20, "0")
                      for i in range(8)])
    letter = lambda i: F.substring(F.lit(_ALPHABET), F.conv(F.substring("_bits", i * 5 + 1, 5), 2, 10)
                                   .cast("int") + 1, F.lit(1))
    return rows.withColumn("_bits", bits).withColumn(
        name, F.concat(*[letter(i) for i in range(32)])).drop("_bits")


def _header(kind: str, record_id: Column, length: Column, *fields: tuple[str, Column]) -> Column:
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"),
             F.concat(F.lit("WARC-Record-ID: "), record_id),
             *[F.concat(F.lit(f"{name}: "), value) for name, value in fields],
             F.concat(F.lit("Content-Length: "), length.cast("string"))]
    return F.concat_ws("\r\n", *lines)


def capture_records(pages: DataFrame, date: str, smallest_revisit: int = 0) -> DataFrame:
    """One row of archive text per page (page_id, url, html), holding its
    request, its response or revisit, and its metadata record.

    Of pages with equal payloads of at least smallest_revisit bytes, the one
    with the largest page_id is the response and the others revisit it; all
    other pages are responses. A null page is empty, a null url gives an empty
    target."""
    html = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                          F.sha1(html).alias("_sha1"))
    known = with_digest(with_group(hashed, "_sha1", "page_id", F.max("page_id").alias("_response")),
                        "_sha1", "_digest")
    urn = lambda kind, page: F.concat(F.lit(f"<urn:capture:{kind}:"), page.cast("string"), F.lit(">"))
    size = F.octet_length("html")
    answer = urn("response", F.col("page_id"))
    shared = [("WARC-Date", F.lit(date)),
              ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " "))]
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), size.cast("string"), F.lit(END))
    request = F.lit("GET / HTTP/1.1" + END)
    note = F.concat(F.lit("page: "), F.col("page_id").cast("string"))
    revisits = (F.col("page_id") != F.col("_response")) & (size >= smallest_revisit)
    response = F.concat(_header("response", answer, F.octet_length(http) + size, *shared, digest),
                        F.lit(END), http, F.col("html"))
    revisit = F.concat(
        _header("revisit", answer, F.octet_length(http), *shared, digest,
                ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/"
                                       "identical-payload-digest")),
                ("WARC-Refers-To", urn("response", F.col("_response")))), F.lit(END), http)
    tied = [*shared, ("WARC-Concurrent-To", answer)]
    return known.select(F.concat_ws(
        END,
        F.concat(_header("request", urn("request", F.col("page_id")), F.octet_length(request), *tied),
                 F.lit(END), request),
        F.when(revisits, revisit).otherwise(response),
        F.concat(_header("metadata", urn("metadata", F.col("page_id")), F.octet_length(note), *tied),
                 F.lit(END), note)).alias("value"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write rows of archive text as gzip files under path."""
    records.write.option("compression", "gzip").option("lineSep", END).text(path)


class _Stream:
    """The bytes of one archive, fed in pieces and parsed record by record."""

    def __init__(self):
        self.data, self.size, self.need = [], 0, 0

    def feed(self, piece: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
        self.data.append(piece)
        self.size += len(piece)
        if self.size < self.need:
            return
        data = b"".join(self.data)
        at = 0
        while (start := data.find(b"WARC/", at)) >= 0 and (end := data.find(b"\r\n\r\n", start)) >= 0:
            lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
            stop = end + 4 + int(fields.get("content-length", 0))
            if stop > len(data):
                self.need = stop - start
                break
            yield fields, data[end + 4:stop]
            at, self.need = stop, 0
            start = -1
        rest = data[max(start, at):] if start >= 0 else data[at:]
        self.data, self.size = [rest], len(rest)


def _record(fields: dict[str, str], block: bytes, with_block: bool) -> tuple:
    """A row for one record. The payload is what follows the HTTP header; a
    revisit holds none, so its header's length and digest speak for it."""
    kind = fields.get("warc-type")
    head, _, payload = block.partition(b"\r\n\r\n")
    digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
    if kind == "response":
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    elif kind == "revisit":
        size = next((int(line.split(b":")[1]) for line in head.split(b"\r\n")
                     if line.lower().startswith(b"content-length:")), None)
    return (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"),
            fields.get("warc-date"), fields.get("warc-concurrent-to"),
            fields.get("warc-refers-to"), digest, size, block if with_block else None)


def read_archives(spark: SparkSession, path: str, with_block: bool = True) -> DataFrame:
    """One row per record of the gzip archives under path; digests and sizes are
    computed from the payloads read. with_block=False leaves the contents out."""
    lines = (spark.read.option("lineSep", END).text(path)
             .select(F.col("value").cast("binary").alias("value"),
                     F.col("_metadata.file_path").alias("file")))

    def parse(batches: Batches) -> Batches:
        schema = pa.schema([(n, pa.string()) for n in (
            "record_id", "record_type", "target_uri", "date", "concurrent_to", "refers_to",
            "payload_digest")] + [("payload_bytes", pa.int64()), ("block", pa.binary())])
        file, stream = None, _Stream()
        for batch in batches:
            rows, held = [], 0
            for name, value in zip(batch.column("file"), batch.column("value")):
                if name.as_py() != file:
                    file, stream = name.as_py(), _Stream()
                for fields, block in stream.feed(value.as_py() + b"\r\n\r\n"):
                    rows.append(_record(fields, block, with_block))
                    held += len(block) * with_block
                if held > 1 << 25:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)

    return map_batches(lines, parse, _RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id, the response or revisit as
    answer, and the requests and metadata records concurrent to it as arrays.

    A record may name the response directly or name another record of the
    capture that does. Records of no known capture are left out; a capture
    without request or metadata has empty arrays."""
    record = F.struct(*[c for c in records.columns])
    tied = records.where(~F.col("record_type").isin("response", "revisit"))
    answers = records.where(F.col("record_type").isin("response", "revisit"))
    hop = tied.where("concurrent_to IS NOT NULL").select(
        F.col("record_id").alias("_via"), F.col("concurrent_to").alias("_next"))
    keyed = (tied.join(hop, F.col("concurrent_to") == F.col("_via"), "left")
             .select(F.coalesce("_next", "concurrent_to").alias("capture_id"), record.alias("_r")))
    parts = answers.select(F.col("record_id").alias("capture_id"), record.alias("_r")).unionByName(keyed)
    kind = F.col("_r.record_type")
    return (parts.groupBy("capture_id").agg(
        F.max(F.when(kind.isin("response", "revisit"), F.col("_r"))).alias("answer"),
        F.collect_list(F.when(kind == "request", F.col("_r"))).alias("requests"),
        F.collect_list(F.when(kind == "metadata", F.col("_r"))).alias("metadata"))
        .where("answer IS NOT NULL"))


def capture_digests(captures: DataFrame) -> DataFrame:
    """Per page of assembled captures: size and digest of the payload, and
    whether its record holds it or refers to another page's."""
    page = lambda urn: F.regexp_extract(urn, r"(-?\d+)>$", 1).cast("long")
    return captures.select(
        page(F.col("capture_id")).alias("page_id"), F.col("answer.payload_bytes").alias("payload_bytes"),
        F.col("answer.payload_digest").alias("payload_digest"),
        F.col("answer.record_type").alias("record_type"),
        page(F.col("answer.refers_to")).alias("refers_to"))
