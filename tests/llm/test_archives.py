"""ARC files of both versions converted to WARC and read back."""

import gzip

import pytest
from pyspark.sql import functions as F

from lakestrata.llm.archives import arc_records, convert_archives, read_arc, read_warc, read_warc_index

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
LONG = b"<p>" + bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n" + b"x" * 100


def arc(name, version, bodies, cut=0):
    """A small archive made up for the test; the URL of each record holds a blank."""
    about = f"{version} 0 Example\n{FIELDS[version]}\n\n".encode()
    middle = "" if version == 1 else f"200 - - 0 {name} "
    out = f"filedesc://{name} 0.0.0.0 20010203040506 text/plain {middle}{len(about)}\n".encode() + about
    for i, body in enumerate(bodies):
        out += f"http://example.org/a {i} 192.0.2.1 2001020304050{i} text/html {middle}{len(body)}\n".encode() + body + b"\n"
    return out[:len(out) - cut]


def http(page, payload):
    return f"HTTP/1.1 200 OK\r\nX-Page: {page}\r\n\r\n".encode() + payload


@pytest.fixture()
def files(spark):
    first = arc("one.arc", 1, [http(7, LONG), http(2, b""), b"plain text"])
    second = gzip.compress(arc("two.arc", 2, [http(3, LONG), http(5, b"short"), http(4, b"short"), http(9, LONG)]))
    return spark.createDataFrame([("x/one.arc", first), ("x/two.arc.gz", second)], "path string, content binary")


def test_both_header_versions(files):
    rows = read_arc(files).orderBy("url", "ip", "captured_at").collect()
    assert sorted(r.record_type for r in rows) == ["resource"] + ["response"] * 6 + ["warcinfo"] * 2
    assert {r.url for r in rows if r.record_type == "response"} == {f"http://example.org/a {i}" for i in range(4)}
    assert {r.captured_at for r in rows if r.record_type == "warcinfo"} == {"2001-02-03T04:05:06Z"}
    assert len({r.record_id for r in rows}) == 9 and not any(r.truncated for r in rows)


def test_payloads_survive_and_repeats_become_revisits(spark, files, scratch):
    page = F.regexp_extract(F.col("http_head").cast("string"), r"X-Page: (\d+)", 1).cast("long")
    convert_archives(files, f"{scratch}/warc", first_by=page)
    payloads = {r.page: bytes(r.payload) for r in read_warc(spark, f"{scratch}/warc").withColumn("page", page)
                .where("record_type = 'response'").collect()}
    assert payloads == {3: LONG, 2: b"", 5: b"short", 4: b"short"}
    index = {r.key: r for r in read_warc_index(spark, f"{scratch}/warc", key=page).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in index.items()} == {
        2: ("response", None, 0), 3: ("response", None, len(LONG)), 4: ("response", None, 5), 5: ("response", None, 5),
        7: ("revisit", 3, len(LONG)), 9: ("revisit", 3, len(LONG))}
    assert index[7].payload_digest == index[3].payload_digest


def test_cut_and_foreign_files():
    records = list(arc_records("cut.arc", arc("cut.arc", 1, [http(1, b"a" * 50)], cut=11)))
    assert records[-1]["truncated"] and records[-1]["payload_bytes"] == 40
    assert list(arc_records("empty.arc", b"")) == []
    with pytest.raises(ValueError, match="version block"):
        list(arc_records("other", b"hello world\n"))
    with pytest.raises(ValueError, match="no record header"):
        list(arc_records("bad.arc", arc("bad.arc", 1, []) + b"http://example.org/ no length\n"))


def test_no_archives(spark, scratch):
    none = spark.createDataFrame([], "path string, content binary")
    convert_archives(none, f"{scratch}/none", first_by=F.col("url"))
    assert read_warc_index(spark, f"{scratch}/none", key=F.col("url")).count() == 0
