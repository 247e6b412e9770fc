"""Conversion of legacy ARC web archives to WARC, with repeated payloads stored once."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.llm.graph import materialize

REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 10_000

ARC_RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("ip", pa.string()),
    ("captured_at", pa.string()), ("truncated", pa.bool_()), ("http_head", pa.binary()), ("payload", pa.binary()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
WARC_RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("captured_at", pa.string()),
    ("refers_to_record", pa.string()), ("http_head", pa.binary()), ("payload", pa.binary()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])


def _spark_schema(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long", pa.bool_(): "boolean"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response, up to its blank line, and the payload after it."""
    end = body.find(b"\r\n\r\n") + 4 if body.startswith(b"HTTP/") else 0
    return (body[:end], body[end:]) if end > 3 else (b"", body)


def arc_records(path: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, plain or gzipped, with the metadata that WARC asks for.

    The version block at the start names the fields of the header lines that follow, which
    differ between versions. Records are cut by the lengths they declare, never by content; a
    record that ends with its file is marked as truncated. The version block becomes a
    warcinfo record, an HTTP response a response, anything else a resource. Record ids follow
    from the archive's name and the record's place in it, so a repeated conversion keeps them.
    """
    content, at, fields = _plain(content), 0, None
    name = path.rsplit("/", 1)[-1]
    while at < len(content):
        if content[at] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        if fields is None:
            if not line.startswith("filedesc://"):
                raise ValueError(f"{path} does not start with an ARC version block")
            url, ip, date, *_, length = line.split(" ")
        else:
            # A URL may hold blanks, so the other fields are counted from the end of the line.
            header = dict(zip(fields, line.rsplit(" ", len(fields) - 1)))
            url, ip, date, length = (header.get(k, "") for k in ("URL", "IP-address", "Archive-date", "Archive-length"))
        if not length.isdigit():
            raise ValueError(f"{path}: no record header at byte {at}: {line[:80]!r}")
        start, size = end + 1, int(length)
        body = content[start:start + size]
        head, payload = split_http(body) if fields else (b"", body)
        kind = "warcinfo" if fields is None else "response" if head else "resource"
        date = date.ljust(14, "0")
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}", "record_type": kind, "url": url,
               "ip": ip, "captured_at": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
               "truncated": len(body) < size, "http_head": head, "payload": payload,
               "payload_digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload)}
        if fields is None:
            fields = body.decode("utf-8", "replace").split("\n")[1].strip().split(" ")
        at = start + size


def warc_records(path: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file, plain or gzipped, cut by their declared lengths."""
    content, at = _plain(content), 0
    while at < len(content):
        start = content.index(b"\r\n\r\n", at) + 4
        header = dict(line.split(": ", 1) for line in content[at:start - 4].decode("utf-8").split("\r\n")[1:])
        end = start + int(header["Content-Length"])
        kind = header["WARC-Type"]
        head, payload = split_http(content[start:end])
        digest = header["WARC-Payload-Digest"].removeprefix("sha256:")
        if kind != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{path}: the payload of {header['WARC-Record-ID']} does not match its digest")
        yield {"record_id": header["WARC-Record-ID"].strip("<>"), "record_type": kind,
               "url": header.get("WARC-Target-URI"), "captured_at": header["WARC-Date"],
               "refers_to_record": header.get("WARC-Refers-To", "").strip("<>") or None, "http_head": head,
               "payload": payload, "payload_digest": digest, "payload_bytes": len(payload)}
        at = end + 4


def _records(files: DataFrame, parse, schema: pa.Schema) -> DataFrame:
    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                yield pa.RecordBatch.from_pylist(list(parse(path, content.as_py())), schema)

    return files.select("path", "content").mapInArrow(parsed, _spark_schema(schema))


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files given as path and content, as the binaryFile source reads them."""
    return _records(files, arc_records, ARC_RECORD)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all WARC files in a folder. A revisit has no payload of its own."""
    return _records(spark.read.format("binaryFile").load(folder), warc_records, WARC_RECORD)


def mark_revisits(records: DataFrame, first_by: Column, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Turn responses that repeat another's payload into revisits of it.

    Of the responses with equal payloads of at least `least_bytes`, that with the smallest
    `first_by` stays (the smallest record id among equals). Adds `original`, the record that a
    revisit refers to, with record_id, url and captured_at.
    """
    eligible = (F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)
    firsts = records.where(eligible).groupBy("payload_digest").agg(
        F.min(F.struct(first_by.alias("rank"), "record_id", "url", "captured_at")).alias("first"),
        F.count(F.lit(1)).alias("copies")).where("copies > 1")
    joined = records.join(firsts.drop("copies"), "payload_digest", "left")
    revisit = eligible & F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id"))
    return joined.withColumns({"original": F.when(revisit, F.col("first").dropFields("rank")),
                               "record_type": F.when(revisit, "revisit").otherwise(F.col("record_type"))}).drop("first")


def warc_text() -> Column:
    """A whole WARC record: header lines, a blank line, and the block with the HTTP head."""
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    http = F.length("http_head") > 0
    lines = [
        F.lit("WARC/1.1\r\n"), line("WARC-Type", "record_type"), line("WARC-Record-ID", F.format_string("<%s>", "record_id")),
        line("WARC-Date", "captured_at"),
        F.when(F.col("record_type") != "warcinfo", F.concat(line("WARC-Target-URI", "url"), line("WARC-IP-Address", "ip"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", F.format_string("<%s>", "original.record_id")),
            line("WARC-Refers-To-Target-URI", "original.url"), line("WARC-Refers-To-Date", "original.captured_at"))),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: unspecified\r\n")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n")]
    return F.concat(F.concat(*[F.coalesce(part, F.lit("")) for part in lines]).cast("binary"), block)


def convert_archives(files: DataFrame, target: str, first_by: Column, least_bytes: int = REVISIT_BYTES) -> None:
    """Convert ARC files to gzipped WARC files in the new folder `target`.

    Each record is written as one text row; the blank lines that end a record are the row
    separator. Lengths are declared in bytes, so payloads may hold anything.
    """
    records = mark_revisits(read_arc(files), first_by, least_bytes)
    (records.select(warc_text().cast("string").alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(target))


def read_warc_index(spark: SparkSession, folder: str, key: Column) -> DataFrame:
    """One row per response or revisit in a folder of WARC files, with revisits resolved.

    `key` identifies a record, computed from its columns. A revisit takes the payload size of
    the response it refers to, whose key is in refers_to.
    """
    index = materialize(read_warc(spark, folder).where("record_type IN ('response', 'revisit')").select(
        key.alias("key"), "record_id", "record_type", "url", "captured_at", "refers_to_record", "payload_digest",
        "payload_bytes"), "warc-index")
    responses = index.where("record_type = 'response'")
    originals = responses.select(F.col("record_id").alias("refers_to_record"), F.col("key").alias("refers_to"),
                                 F.col("payload_bytes").alias("original_bytes"))
    revisits = index.where("record_type = 'revisit'").join(originals, "refers_to_record", "left")
    return responses.withColumn("refers_to", F.lit(None).cast(responses.schema["key"].dataType)).unionByName(
        revisits.withColumn("payload_bytes", F.col("original_bytes")).drop("original_bytes"))
