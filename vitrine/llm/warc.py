"""Web archives (WARC 1.1): writing pages, and reading archives that may be damaged.

The writer stores each distinct payload once; further pages with it become revisit
records.  Archives go through Spark's text writer, so any file system works and a lost
executor leaves no half-written archive behind.

The reader trusts nothing it has not checked.  Where a gzip member breaks off, it keeps
what inflates up to the damage and goes on at the next member.  Where a record has no valid
header, the wrong length or the wrong digest, it searches for the next version line that
holds up.  It reports the bytes it had to skip.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 1000
#: Record ids are this prefix and the page id.
PAGE_URN = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_CHUNK = 1 << 16
_MEMBER_BYTES = 1 << 23

SCHEMA = ("file string, offset long, record_type string, record_id string, target_uri string, "
          "refers_to string, payload_bytes long, payload_digest string, payload binary, error string")


class Record(NamedTuple):
    """A record, or a skipped gap: then ``error`` says why and ``size`` is its length, in
    bytes of the file where they could not be inflated."""

    offset: int
    headers: dict[str, str]
    payload: bytes
    size: int
    error: str | None = None


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest, 40 bits (10 hexadecimal digits) at a time."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    hexadecimal = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), digits, letters)


def _member(record: Column) -> Column:
    """A record as a gzip member of its own, without the last byte.  That byte is the highest
    of the inflated size and always zero, because longer records go on in further members."""
    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            raw = value.as_buffer()
            parts = [zlib.compress(raw[a:a + _MEMBER_BYTES], wbits=31) for a in range(0, len(raw), _MEMBER_BYTES)]
            out.append(b"".join(parts)[:-1])
        return pa.array(out, pa.binary())
    return run(record)


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into new archives.

    The payload is the html in UTF-8; a missing one is empty.  Of the pages with equal
    payloads of at least ``revisit_from`` bytes, that with the largest page_id is stored as
    response and the others refer to it.  An archive has at most a thousand records, each a
    gzip member of its own, so damage costs no other record.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda page: F.concat(F.lit(f"<{PAGE_URN}"), page.cast("string"), F.lit(">"))
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html")))
    first = (rows.filter(F.octet_length("html") >= revisit_from)
             .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
             .filter("pages > 1"))
    rows = rows.join(first, "digest", "left")
    again = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    block = F.concat(F.lit(_HTTP), F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.coalesce("page_id", F.lit("")))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("url")),
        F.when(again, F.concat(line("WARC-Refers-To", urn(F.col("original"))), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block, F.lit("\r\n\r\n"))
    # The writer ends every line with the zero byte that the members lack.
    (rows.select(_member(record).cast("string").alias("value")).write
     .option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(folder))


def _before_damage(inflate, chunk: bytes) -> tuple[bytes, int]:
    """What a chunk that fails to inflate gives up to the damage, and the place of the first
    bad byte.  Ever smaller steps close in on it."""
    out, at, step = [], 0, _CHUNK >> 1
    while step:
        trial = inflate.copy()
        try:
            out.append(trial.decompress(chunk[at:at + step]))
            inflate, at = trial, at + step
        except zlib.error:
            pass
        step >>= 1
    rest = chunk[at:at + 1]
    try:
        while piece := inflate.decompress(rest, 1):
            out.append(piece)
            rest = inflate.unconsumed_tail
    except zlib.error:
        pass
    return b"".join(out), at


def _members(raw: bytes) -> Iterator[tuple[bytes, str | None, int]]:
    """Inflated stretches of an archive; a broken one ends in an error and the number of the
    file's bytes that are skipped, and reading goes on at the next gzip member."""
    at = 0
    while at < len(raw):
        if raw[at:at + 3] != _MEMBER:
            after = raw.find(_MEMBER, at)
            plain = raw[at:] if after < 0 or _VERSION.match(raw, at) else raw[at:after]
            yield plain, None, 0
            at += len(plain)
            continue
        inflate, out, error, place = zlib.decompressobj(31), [], None, at
        while not inflate.eof and place < len(raw) and not error:
            chunk, before = raw[place:place + _CHUNK], inflate.copy()
            try:
                out.append(inflate.decompress(chunk))
                place += len(chunk)
            except zlib.error as problem:
                error = str(problem)
                sound, bad = _before_damage(before, chunk)
                out.append(sound)
                place += bad
        if not error and inflate.eof:
            at = place - len(inflate.unused_data)
            yield b"".join(out), None, 0
            continue
        after = raw.find(_MEMBER, at + 1)
        at = after if after > 0 else len(raw)
        yield b"".join(out), error or "gzip member breaks off", max(at - place, 0)


def _parse(data: bytes, start: int) -> tuple[Record, int] | None:
    """The record at ``start`` and where it ends, if it passes every check."""
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        return None
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = headers.get("content-length", "")
    if not length.isdecimal() or not headers.get("warc-type") or not headers.get("warc-record-id"):
        return None
    end = head + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    payload = data[head + 4:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    digest = headers.get("warc-payload-digest", "")
    if digest.startswith("sha1:") and headers["warc-type"] != "revisit" \
            and digest[5:] != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        return None
    return Record(start, headers, payload, len(payload)), end + 4


def _stretches(raw: bytes) -> Iterator[tuple[bytes, str | None, int]]:
    """Inflated stretches with sound neighbours joined while a record may go on in the next."""
    held: list[bytes] = []
    for data, error, skipped in _members(raw):
        held.append(data)
        if error or len(data) != _MEMBER_BYTES:
            yield b"".join(held), error, skipped
            held = []
    if held:
        yield b"".join(held), None, 0


def salvage(raw: bytes) -> Iterator[Record]:
    """All sound records of an archive, compressed or not, and the gaps between them.
    Offsets count inflated bytes."""
    base = 0
    for data, error, skipped in _stretches(raw):
        at = lost = 0
        while at < len(data):
            found = _parse(data, at) if _VERSION.match(data, at) else None
            if found:
                if lost < at:
                    yield Record(base + lost, {}, b"", at - lost, "no valid record")
                yield found[0]._replace(offset=base + at)
                at = lost = found[1]
            else:
                later = _VERSION.search(data, at + 1)
                at = later.start() if later else len(data)
        if lost < len(data):
            yield Record(base + lost, {}, b"", len(data) - lost, "no valid record")
        base += len(data)
        if error:
            yield Record(base, {}, b"", skipped, error)


def _read(keep_payload: bool):
    urn = re.compile(r"^<(.*)>$")
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        types = dict(zip(names, (pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(),
                                 pa.binary(), pa.string())))
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for r in salvage(content.as_py()):
                    get = r.headers.get
                    rows.append((
                        path.as_py(), r.offset, get("warc-type"), urn.sub(r"\1", get("warc-record-id", "")) or None,
                        get("warc-target-uri"), urn.sub(r"\1", get("warc-refers-to", "")) or None, r.size,
                        get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        r.payload if keep_payload and not r.error else None, r.error))
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, types[n]) for n, c in zip(names, columns)], names)
    return run


def read_archives(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """Records of all archives in a folder, one row each, and one row with an ``error`` for
    every gap.  Each archive is read by one task and must fit into its memory."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_read(keep_payload), SCHEMA)


def resolved(records: DataFrame) -> DataFrame:
    """Sound records with revisits given the size of the payload they refer to; NULL if
    that record is missing."""
    sound = records.filter("error is null")
    stored = sound.filter("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("_stored")).dropDuplicates(["refers_to"])
    return (sound.join(stored, "refers_to", "left")
            .withColumn("payload_bytes", F.when(F.col("record_type") == "revisit", F.col("_stored"))
                        .otherwise(F.col("payload_bytes"))).drop("_stored"))
