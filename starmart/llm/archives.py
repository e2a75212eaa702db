"""Web archives (WARC): write pages as records and read them back safely.

Writing: one page of each group of equal payloads is a ``response`` record, the
others are ``revisit`` records that name it. The files are gzip-compressed text
written by Spark's own writer, so they land in any store that Spark can reach.

Reading: a file is cut wherever the record magic occurs, also inside a payload.
Tasks emit each candidate's offset and the offset its Content-Length leads to.
Pointer jumping from the start of each file then finds the candidates on the
true chain, in as many rounds as the logarithm of a file's record count; magic
inside a payload is never reached and stays part of that payload.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import KeyFilter, lookup_side, packed, table, text_of
from starmart.session import saved, work_path

#: What a record of version 1.0 or 1.1 begins with; ``VERSIONS`` follow.
MAGIC = "WARC/1."
VERSIONS = (b"0\r\n", b"1\r\n")
BREAK = "\r\n\r\n"
_LENGTH = re.compile(rb"(?i)(?:^|\r\n)Content-Length:[ \t]*(\d+)[ \t]*(?:\r\n|$)")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as archives state it: 20 bits (5 hex digits) give 4 characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) below ``path``.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest ``page_id`` is the response. NULL html is an empty payload, NULL
    url an empty address; rows without a ``page_id`` revisit a numbered page if
    there is one. Exact repeats of the chosen row are responses as well.
    """
    rows = packed(pages).select("row.page_id", text_of("row.url").alias("url"), text_of("row.html").alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html")))
    groups = lookup_side(
        rows.where(F.octet_length("html") >= min_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(groups, "digest", "left")
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(BREAK))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    kind = F.when(again, F.concat(
        F.lit("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
              "\r\nWARC-Refers-To: "), _record_id(F.col("first_id")))).otherwise("response")
    record = F.concat(
        F.lit(MAGIC + "1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", ""),
        F.lit(f"\r\nWARC-Date: {captured}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(BREAK), block)
    rows.select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Offsets of the pieces of each file, and the offset to which each piece's header leads."""
    at, offset = None, 0
    for batch in batches:
        starts, follows = [], []
        for file, block, piece in zip(batch["file"].to_pylist(), batch["block"].to_pylist(), batch["piece"], strict=True):
            if block:
                raise ValueError(f"{file} was split between tasks; archives must be gzip-compressed")
            if file != at:
                at, offset = file, 0
            data = piece.as_py()
            end = data.find(b"\r\n\r\n") if data.startswith(VERSIONS) else -1
            length = _LENGTH.search(data, 0, end + 2) if end >= 0 else None
            starts.append(offset)
            follows.append(offset + end + 8 + int(length[1]) + len(MAGIC) if length and len(length[1]) < 16 else None)
            offset += len(data) + len(MAGIC)
        yield pa.record_batch([batch["file"], pa.array(starts, pa.int64()), pa.array(follows, pa.int64()), batch["piece"]],
                              names=["file", "start", "next", "piece"])


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Every file cut at the magic: ``start`` is a piece's offset, just after its magic."""
    lines = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("piece"))
    return lines.mapInArrow(_with_offsets, "file string, start long, next long, piece binary")


def reachable(links: DataFrame) -> DataFrame:
    """The ``file, start`` rows that the chain of ``next`` offsets visits from each file's first record."""
    jumps = saved(links.select("file", "start", "next"))
    found = saved(jumps.where(F.col("start") == len(MAGIC)).select("file", "start"))
    while True:
        landed = found.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        landed = saved(landed.join(jumps.select("file", "start"), ["file", "start"], "left_semi"))
        if landed.isEmpty():
            return found
        found = saved(found.unionByName(landed))
        onward = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = saved(jumps.join(onward, ["file", "next"], "left").select("file", "start", F.col("beyond").alias("next")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, one row each, with their whole payload.

    Returns ``record_id, page_id, record_type, refers_to, stated_bytes, stated_digest,
    payload``; a revisit has an empty payload and states that of its response.
    ``page_id`` and ``refers_to`` are NULL for records that others wrote, whose
    ``record_id`` isn't made of a page's number.
    """
    pieces = _pieces(spark, path)
    links = saved(pieces.select("file", "start", "next"))
    heads = reachable(links).select("file", "start", F.col("start").alias("head"))
    along = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    owned = (links.select("file", "start").join(heads, ["file", "start"], "left")
             .withColumn("owner", F.last("head", ignorenulls=True).over(along)))
    owned = saved(owned.withColumn("parts", F.count(F.lit(1)).over(Window.partitionBy("file", "owner")))
                  .select("file", "start", "owner", "parts").where("owner is null or parts > 1"))
    # Nearly every piece is a whole record. Only the others have to be looked up and moved.
    key = F.xxhash64("file", "start")
    marked = KeyFilter(owned.select(key)).mark(pieces.select("file", "start", "piece"), key, "cut")
    cut = saved(marked.where("cut").join(owned, ["file", "start"], "left"))
    whole = marked.where("not cut").select(F.col("piece").alias("record")).unionByName(
        cut.where("parts is null").select(F.col("piece").alias("record")))
    # Payloads that hold the magic were cut there; put their pieces together again.
    parts = F.transform(F.array_sort(F.collect_list(F.struct("start", F.hex("piece").alias("piece")))), lambda p: p["piece"])
    mended = (cut.where("owner is not null").groupBy("file", "owner")
              .agg(F.unhex(F.array_join(parts, MAGIC.encode().hex())).alias("record")).select("record"))
    return _parsed(whole).unionByName(_parsed(mended))


def _parsed(records: DataFrame) -> DataFrame:
    text = F.col("record").cast("string")
    head = F.substring_index(text, BREAK, 1)
    http = F.substring_index(F.substring_index(text, BREAK, 2), BREAK, -1)
    skip = F.octet_length(head) + F.octet_length(http) + 2 * len(BREAK)
    # The block ends before the blank lines that close a record.
    size = F.octet_length("record") - skip - len(BREAK)

    def field(part: Column, name: str, value: str) -> Column:
        found = F.regexp_extract(part, rf"(?i)(?:^|\r\n){name}:[ \t]*{value}", 1)
        return F.when(found != "", found)

    return records.select(
        field(head, "WARC-Record-ID", "<?([^>\r\n]*)").alias("record_id"),
        field(head, "WARC-Record-ID", "<urn:page:([0-9-]+)>").cast("long").alias("page_id"),
        field(head, "WARC-Type", r"(\w+)").alias("record_type"),
        field(head, "WARC-Refers-To", "<urn:page:([0-9-]+)>").cast("long").alias("refers_to"),
        field(http, "Content-Length", r"(\d+)").cast("long").alias("stated_bytes"),
        field(head, "WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("stated_digest"),
        F.expr("substring(record, 1, 0)").alias("nothing"), skip.alias("skip"), size.alias("size"), "record",
    ).select("record_id", "page_id", "record_type", "refers_to", "stated_bytes", "stated_digest",
             F.when(F.col("size") > 0, F.substring("record", F.col("skip") + 1, F.col("size")))
             .otherwise(F.col("nothing")).alias("payload"))


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to an archive, read the archives back: one row per page.

    Size and digest of a response are taken from the payload that was read; a
    revisit's are those its record states.
    """
    path = work_path(spark, "archives", uuid.uuid4().hex)
    write_archives(table(spark, source_dir, "pages"), path)
    whole = F.col("record_type") == "response"
    return read_archives(spark, path).select(
        "page_id",
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
        F.when(whole, payload_digest(F.col("payload"))).otherwise(F.col("stated_digest")).alias("payload_digest"),
        "record_type", "refers_to")
