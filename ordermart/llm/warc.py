"""Write web pages as WARC archives, and read archives back even where they are damaged.

The writer makes standard ``.warc.gz`` files: one gzip member per record.
The reader checks each member and record. After a failed check it searches
for the next gzip member or version line that parses, goes on from there, and
reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import WorkTables, read_table

# Payloads below this size are always stored in full.
REVISIT_BYTES = 100
# Bytes of payload for one archive file; a reader holds one file at a time.
ARCHIVE_BYTES = 32 << 20
RECORD_SCHEMA = """path string, kind string, start long, end long, reason string, warc_type string, record_id string,
    target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"""
_GZIP = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_STARTS = re.compile(re.escape(_GZIP) + rb"|" + _VERSION.pattern)
# Compressed bytes that are unpacked at a time.
UNPACK_BYTES = 64 << 10
_GUARD = zlib.compress(b"", 9, 31)
_DATE = "2026-01-01T00:00:00Z"


class Damaged(ValueError):
    """A record or member that fails a check."""


# -- writing -----------------------------------------------------------------


def _uri(kind: str, value: str) -> str:
    return f"urn:{kind}:{quote(value, safe='')}"


def _record(key: str, url: str | None, payload: bytes | None, refers_to: str | None, size: int, digest: str) -> bytes:
    """One record as a gzip member without its last byte, which is always zero."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if payload is None else 'response'}",
        f"WARC-Record-ID: <{_uri('page', key)}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
    ]
    if payload is None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{_uri('page', refers_to)}>",
            f"X-Payload-Length: {size}",
        ]
    block = http + (payload or b"")
    raw = "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    member = zlib.compress(raw, 6, 31)
    # A member ends with its length; from 16 MiB on that isn't zero, so an empty member follows.
    return (member if member[-1] == 0 else member + _GUARD)[:-1]


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for at in range(0, len(rows), 256):
            part = rows.iloc[at : at + 256]
            made = [
                _record(key, url, None if revisit else bytes(payload), str(first), int(size), digest)
                for key, url, payload, revisit, first, size, digest in part.itertuples(index=False, name=None)
            ]
            yield pd.DataFrame({"record": made}, dtype=object)


def write_archives(pages: DataFrame, key: str, url: Column, payload: Column, path: str) -> None:
    """One WARC record per row of ``pages``, as gzip members in the files of ``path``.

    Of equal payloads of at least 100 bytes, the one with the smallest key is
    stored and the others refer to it (``revisit``); rows that repeat that
    key are stored too. A null payload is an empty one. A row with a null key
    gets an empty id and never serves as the original. The folder must be new.
    """
    rows = pages.select(
        F.col(f"`{key}`").alias("key"), url.cast("string").alias("url"), F.coalesce(payload, F.lit("").cast("binary")).alias("payload")
    ).withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    work = WorkTables(pages.sparkSession, "warc")
    repeated = work.write(
        "repeated",
        rows.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where((F.col("copies") > 1) & F.col("first").isNotNull())
        .select("digest", "first"),
    )
    marked = rows.join(repeated, "digest", "left").withColumn(
        "revisit", F.coalesce(~F.col("first").eqNullSafe(F.col("key")), F.lit(False)) & F.col("first").isNotNull()
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    dealt = marked.select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"),
        "url",
        F.when(~F.col("revisit"), F.col("payload")).alias("payload"),
        "revisit",
        F.coalesce(F.col("first").cast("string"), F.lit("")).alias("first"),
        "size",
        "digest",
    ).repartition(max(1, -(-total // ARCHIVE_BYTES)), F.xxhash64("key", "digest"))
    made = dealt.mapInPandas(_records, "record binary").select(F.col("record").cast("string"))
    # The text writer puts raw bytes on any store that Spark can write; its separator is each member's last byte.
    made.write.option("lineSep", "\0").text(path)
    work.remove("repeated")


# -- reading -----------------------------------------------------------------


def _parse(raw: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` and where the next one starts; ``Damaged`` if it fails a check."""
    if not _VERSION.match(raw, at):
        raise Damaged("no version line")
    if (head_end := raw.find(b"\r\n\r\n", at)) < 0:
        raise Damaged("headers don't end")
    lines = raw[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length, start = head.get("content-length", ""), head_end + 4
    if not length.isascii() or not length.isdigit():
        raise Damaged("no length")
    end = start + int(length)
    if raw[end : end + 4] != b"\r\n\r\n":
        raise Damaged("record doesn't end where its length says")
    block = raw[start:end]
    is_http = head.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    digest, revisit = hashlib.sha256(payload).hexdigest(), head.get("warc-type") == "revisit"
    said = head.get("warc-payload-digest", "")
    if said.startswith("sha256:") and not revisit and said[7:].lower() != digest:
        raise Damaged("payload doesn't match its digest")
    size = head.get("x-payload-length", "") if revisit else str(len(payload))
    return {
        "warc_type": head.get("warc-type"),
        "record_id": head.get("warc-record-id", "").strip("<>"),
        "target_uri": head.get("warc-target-uri"),
        "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
        "payload_bytes": int(size) if size.isdigit() else None,
        "payload_digest": (said[7:].lower() if said.startswith("sha256:") else None) if revisit else digest,
        "payload": None if revisit else payload,
    }, end + 4


def _member(data: bytes, at: int, limit: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``at`` unpacks to before ``limit``, where that ends, and what stopped it early, if anything."""
    unpack, parts, step = zlib.decompressobj(31), [], UNPACK_BYTES
    while at < limit and not unpack.eof:
        before = unpack.copy() if step > 1 else None
        end = min(at + step, limit)
        try:
            parts.append(unpack.decompress(data[at:end]))
        except zlib.error as error:
            if before is None:
                return b"".join(parts), at, f"gzip: {error}"
            unpack, step = before, 1  # up to the very byte that fails
            continue
        at = end
    return b"".join(parts), at - len(unpack.unused_data), "" if unpack.eof else "gzip member is cut off"


def _records_in(raw: bytes, fault: str) -> Iterator[dict]:
    """Records of an unpacked member, and a gap for each stretch between them that fails a check."""
    at, gap, reason = 0, None, ""
    while at < len(raw):
        try:
            record, end = _parse(raw, at)
        except Damaged as error:
            if gap is None:
                gap, reason = at, str(error)
            following = _VERSION.search(raw, at + 1)
            at = following.start() if following else len(raw)
            continue
        if gap is not None:
            yield {"kind": "gap", "reason": f"{reason} (unpacked bytes {gap} to {at})"}
            gap = None
        yield {"kind": "record", "reason": fault or None, **record}
        at = end
    if gap is not None or fault:
        yield {"kind": "gap", "reason": f"{fault or reason} (unpacked bytes {at if gap is None else gap} to {at})"}


def _next_start(data: bytes, at: int, raw: bytes) -> int:
    """The next good plain record, or gzip member with a version line, from ``at`` on; else the end.

    ``raw`` is what a damaged member before it unpacks to: records that the
    member stores uncompressed are its own.
    """
    for found in _STARTS.finditer(data, at):
        start = found.start()
        if data[start : start + 3] == _GZIP:
            if _VERSION.search(_member(data, start, len(data))[0]):
                return start
            continue
        try:
            _, end = _parse(data, start)
        except Damaged:
            continue
        if data[start:end] not in raw:
            return start
    return len(data)


def _at(data: bytes, at: int) -> tuple[list[dict], int]:
    """Records and gaps of what starts at ``at``, and its end; ``Damaged`` if it has no good record."""
    if data[at : at + 3] != _GZIP:
        record, end = _parse(data, at)
        return [{"kind": "record", **record}], end
    raw, end, fault = _member(data, at, len(data))
    if fault:
        # The next member may have been unpacked as part of this one.
        end = _next_start(data, at + 1, raw)
        raw, _, fault = _member(data, at, end)
    found = list(_records_in(raw, fault))
    if (raw or fault) and not any(row["kind"] == "record" for row in found):
        raise Damaged(fault or found[0]["reason"])
    return found, end


def salvage(data: bytes) -> Iterator[dict]:
    """Records of an archive in order, and a ``gap`` for each stretch of bytes that had to be skipped.

    A gap inside a gzip member has the member's positions, and its reason
    names the unpacked bytes. Records of a member that fails its own check
    have that check as ``reason``: unless they state a SHA-256 digest, their
    payload may be damaged.
    """
    at, gap, reason = 0, None, ""
    while at < len(data):
        if data[at] == 0 and gap is None:  # zero padding between members
            at += 1
            continue
        try:
            found, end = _at(data, at)
        except Damaged as error:
            if gap is None:
                gap, reason = at, str(error)
            following = _STARTS.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"kind": "gap", "start": gap, "end": at, "reason": reason}
            gap = None
        for row in found:
            yield {"start": at, "end": end, **row}
        at = end
    if gap is not None:
        yield {"kind": "gap", "start": gap, "end": len(data), "reason": reason}


def _salvage_files(with_payload: bool):
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, data in files.itertuples(index=False, name=None):
                rows, held = [], 0
                for row in salvage(bytes(data)):
                    if not with_payload:
                        row["payload"] = None
                    held += 200 + len(row.get("payload") or b"")
                    rows.append({"path": path, **row})
                    if held > 8 << 20:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Rows of kind ``record`` and ``gap`` from the WARC files (plain or gzip) under ``path``.

    ``start`` and ``end`` are byte positions in the file. A gap has the
    ``reason`` of the first failed check; a record has one if its gzip member
    failed a check elsewhere (see ``salvage``). A revisit has no payload of its own.
    An empty file has no rows. Each file is read whole by one task.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where(F.col("length") > 0).select("path", "content").mapInPandas(_salvage_files(with_payload), RECORD_SCHEMA)


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back, and list what they hold.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256 of
    the full payload), ``record_type``, and ``refers_to`` (the page with the
    stored payload, for revisits).
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    path = f"{WorkTables(spark, 'archives').root}/pages"
    write_archives(pages, "page_id", F.col("url"), F.col("html").cast("binary"), path)
    return (
        read_archives(spark, path, with_payload=False)
        .where("kind = 'record'")
        .select(
            F.expr("try_cast(regexp_extract(record_id, '^urn:page:(-?[0-9]+)$', 1) as bigint)").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            F.col("warc_type").alias("record_type"),
            F.expr("try_cast(regexp_extract(refers_to, '^urn:page:(-?[0-9]+)$', 1) as bigint)").alias("refers_to"),
        )
    )
