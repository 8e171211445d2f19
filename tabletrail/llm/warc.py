"""Writing web pages as WARC archives and reading archives back.

A record says how long it is, so it points to its successor. Text between two record
starts may itself look like a record, when a page quotes an archive. Reading therefore
takes every magic string as a candidate and keeps the candidates that the chain from the
start of the file reaches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletrail.llm.common import stored

MAGIC = "WARC/"
_END = "\r\n\r\n"
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def payload_digest(payload: Column) -> Column:
    """Upper-case base 32 of the SHA-1 of a text's UTF-8 bytes, as archives write it."""
    hexed = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(hexed, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*groups), *_BASE32)


def write_archives(
    pages: DataFrame, path: str, id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0
) -> None:
    """Write one record per page to new WARC files in the folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is a response; the others are revisits that name it and carry no payload.
    Smaller payloads are always responses. A null payload counts as empty, a null url
    as ``about:blank``, and repeated rows of the smallest id are all responses. Other
    columns are dropped.
    """
    rows = pages.select(
        F.col(id).cast("string").alias("id"), F.col(id).alias("rank"),
        F.coalesce(F.regexp_replace(F.col(url), r"[\r\n ]", "%20"), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
    ).withColumn("digest", payload_digest(F.col("payload")))
    # Only payloads that repeat are looked up; this table is written so that its size is known.
    large = rows.where(F.octet_length("payload") >= least_bytes)
    repeated = large.groupBy("digest").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = stored(repeated.where("n > 1").select("digest", "first"), "warc-repeated")
    again = (F.octet_length("payload") >= least_bytes) & ~F.col("rank").eqNullSafe(F.col("first")) & F.col("first").isNotNull()
    rows = rows.join(repeated, "digest", "left").withColumn("again", again)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit(_END),
    )
    block = F.concat(http, F.when(F.col("again"), F.lit("")).otherwise(F.col("payload")))
    uri = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page, F.lit("")), F.lit(">\r\n"))
    revisit = F.concat(
        F.lit("WARC-Type: revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
              "WARC-Refers-To: "), uri(F.col("first").cast("string")),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\n"), F.when(F.col("again"), revisit).otherwise(F.lit("WARC-Type: response\r\n")),
        F.lit("WARC-Record-ID: "), uri(F.col("id")),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit(_END), F.col("block"),
    )
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", _END).text(path)


def header(headers: Column, name: str) -> Column:
    """A header field's value, or null; names are case-insensitive."""
    found = F.regexp_extract(headers, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(headers.rlike(rf"(?im)^{name}:"), found)


def _segments(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The text from each record magic to the next, with what is needed to place it in its file."""
    rows = spark.read.option("lineSep", _END + MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), "value",
    )
    first = (F.col("split") == 0) & F.startswith("value", F.lit(MAGIC))
    body = F.when(first, F.substr("value", F.lit(len(MAGIC) + 1))).otherwise(F.col("value"))
    headers = F.substring_index("body", _END, 1)
    return rows.withColumns({"bytes": F.octet_length("value"), "body": body}).drop("value").withColumn(
        "headers", headers
    ).withColumn("length", header(F.col("headers"), "Content-Length").try_cast("bigint"))


def _chained(segments: DataFrame, also: list[str]) -> DataFrame:
    """Place segments in their files and find the record that holds each.

    Adds ``start`` and ``record`` (the start of the last reachable record at or before
    it). Windows take a file's segments, which are small rows unless ``also`` has texts.
    """
    in_file = Window.partitionBy("file").orderBy("split", "at")
    separator = len(_END + MAGIC)
    before = F.sum(F.col("bytes") + separator).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    head = F.octet_length("headers") + len(_END)
    placed = segments.select("file", "split", "at", "bytes", "length", head.alias("head"), *also).withColumn(
        "start", F.coalesce(before - len(MAGIC), F.lit(0))
    )
    placed = placed.withColumn("next", F.col("start") + len(MAGIC) + F.col("head") + F.col("length") + len(_END))
    # Segments that lead to the one right after them form runs; only a run's end jumps.
    leads = F.col("next").eqNullSafe(F.lead("start").over(in_file))
    placed = placed.withColumn("leads", leads)
    breaks = F.sum(F.when(F.col("leads"), 0).otherwise(1)).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("run", F.coalesce(breaks, F.lit(0)))
    entries = _entries(placed.select("file", "start", "run", "next", "leads"))
    reached = placed.join(entries, ["file", "run"], "left").withColumn("real", F.col("start") >= F.col("entry"))
    return reached.withColumn("record", F.last(F.when(F.col("real"), F.col("start")), ignorenulls=True).over(in_file))


def _entries(placed: DataFrame) -> DataFrame:
    """Where the chain from each file's start enters each run it reaches: ``file, run, entry``.

    Pointer jumping: every round doubles the runs that a pointer skips, so a file whose
    chain has n jumps takes about log2(n) rounds.
    """
    starts = placed.select("file", F.col("start").alias("next"), F.col("run").alias("to"))
    jumps = placed.where(~F.col("leads")).select("file", "run", "next").join(starts, ["file", "next"])
    jumps = stored(jumps.select("file", "run", "to", F.col("next").alias("entry")), "warc-jumps")
    reached = placed.where("start = 0 and next is not null").select("file", "run", F.lit(0).cast("bigint").alias("entry"))
    while not jumps.isEmpty():
        ahead = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = stored(reached.union(ahead).distinct(), "warc-reached")
        then = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("to2"), F.col("entry").alias("entry2"))
        jumps = stored(
            jumps.join(then, ["file", "to"]).select("file", "run", F.col("to2").alias("to"), F.col("entry2").alias("entry")),
            "warc-jumps",
        )
    return reached


def read_archives(
    spark: SparkSession, path: str, fields: Callable[[Column, Column], dict[str, Column]] | None = None
) -> DataFrame:
    """One row per record of uncompressed WARC files: ``file``, ``offset`` and the ``fields``.

    ``fields`` makes columns from a record's header text and its block; by default these two,
    as ``headers`` and ``block``. They are computed where the file is read, so that only
    their results are shuffled. Files are read in splits of any size. Records inside other
    records' blocks are not returned, nor are files that don't start with a record.
    """
    fields = fields or (lambda headers, block: {"headers": headers, "block": block})

    def made(text: Column, headers: Column, length: Column) -> Column:
        block = F.substr(text, F.length(headers) + len(_END) + 1)
        extra = F.octet_length(block) - length  # the blank lines after a file's last record
        block = F.when(extra == len(_END), F.substr(block, F.lit(1), F.length(block) - len(_END))).otherwise(block)
        return F.struct(*[c.alias(n) for n, c in fields(headers, block).items()])

    segments = _segments(spark, path)
    extra = F.octet_length("body") - F.octet_length("headers") - len(_END) - F.col("length")
    whole = F.coalesce(extra.isin(0, len(_END)), F.lit(False))
    summed = segments.withColumns({"whole": whole, "made": F.when(whole, made(F.col("body"), F.col("headers"), F.col("length")))})
    placed = stored(_chained(summed, ["whole", "made"]).where("real"), "warc-records")
    regular = placed.where("whole").select("file", F.col("start").alias("offset"), "made.*")
    # Records that quote record starts are in pieces; only their files are read again, with text.
    quoting = placed.where("not whole").select("file").distinct()
    if quoting.isEmpty():
        return regular
    pieces = _chained(segments.join(quoting, "file", "left_semi"), ["body"])
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "body"))), lambda p: p["body"]), _END + MAGIC)
    rebuilt = pieces.where("record is not null").groupBy("file", "record").agg(joined.alias("body"), F.count(F.lit(1)).alias("n"))
    rebuilt = rebuilt.join(
        placed.where("not whole").select("file", F.col("start").alias("record"), "length"), ["file", "record"]
    )
    again = made(F.col("body"), F.substring_index("body", _END, 1), F.col("length"))
    return regular.unionByName(rebuilt.select("file", F.col("record").alias("offset"), again.alias("made")).select("file", "offset", "made.*"))
