"""Finding credentials, and telling live ones from widely copied examples.

Patterns find candidates. How a candidate is spread over the corpus tells what it is: a
sample key from a manual turns up in the repositories of many owners, a live credential
in those of one. Candidates are counted by hash, so the values themselves are not kept.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrail.llm.common import stored

# Kinds in the order in which spans that begin together are listed: pattern, group that
# holds the value, and the least length of that group.
CREDENTIALS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
# Mixed runs that no pattern above covers. They count as credentials only if one owner has them.
_OPAQUE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])[A-Za-z0-9_-]{24,}")

_SPAN = "struct<kind:string,start:int,end:int,hash:bigint>"


def _compiled() -> list[tuple[str, re.Pattern[str], int, int, re.Pattern[str] | None]]:
    """Each kind with a cheap pattern that a text must match before the full one is tried."""
    hints = {"assign": r"(?i:passw|secret|token|api_?key)", "access": r"AKIA", "hex": r"[0-9a-f]{24}"}
    return [(k, re.compile(p, re.ASCII), g, n, re.compile(hints[k], re.ASCII)) for k, p, g, n in CREDENTIALS]


def find_spans(text: str, kinds: list) -> list[dict]:
    """Leftmost matches of every kind, by start and then by kind; positions in code points."""
    out = []
    for order, (kind, pattern, group, least, hint) in enumerate(kinds):
        if hint.search(text):
            for m in pattern.finditer(text):
                if m.end(group) - m.start(group) >= least:
                    out.append((m.start(), order, kind, m.end(), m.group(group)))
    out.sort()
    starts, reach = [s for s, *_ in out], [0, *accumulate((e for *_, e, _ in out), max)]
    for m in _OPAQUE.finditer(text):
        if reach[bisect_left(starts, m.end())] <= m.start():  # nothing that starts before its end reaches into it
            out.append((m.start(), len(kinds), "opaque", m.end(), m.group()))
    return [
        {"kind": k, "start": s, "end": e, "hash": xxhash.xxh3_64_intdigest(v.encode()) - (1 << 63)}
        for s, _, k, e, v in sorted(out)
    ]


def candidate_spans(docs: DataFrame, id: str, owner: str, repository: str, text: str) -> DataFrame:
    """Columns ``id, owner, repository, spans``: all candidates of every whole text."""
    rows = docs.select(
        F.col(id).alias("id"), F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"), F.col(text).alias("text"),
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = _compiled()
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("hash", pa.int64())])
        for batch in batches:
            found = [find_spans(t.as_py() or "", kinds) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.list_(span))], ["id", "owner", "repository", "spans"]
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, owner string, repository string, spans array<{_SPAN}>")


def scan_secrets(
    docs: DataFrame, id: str = "doc_id", owner: str = "source", repository: str | None = None,
    text: str = "text", max_owners: int = 2, max_repositories: int = 100,
) -> DataFrame:
    """The credentials of every document, with how widely each is copied.

    Returns a row per row of ``docs``: the id column and ``spans``, an array of ``kind,
    start, end, owners, repositories, live`` by start, then by kind as in ``CREDENTIALS``.
    A span is ``live`` if at most ``max_owners`` owners have its value, in about
    ``max_repositories`` repositories at most: a key in more is an example. Spans of the kind
    ``opaque`` (long mixed runs) are dropped unless live. Without ``repository``, each
    document is one. A null text has no spans, null owners count as one owner, and other
    columns are dropped.
    """
    found = candidate_spans(docs, id, owner, repository or id, text)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    single = found.where(F.size("spans") > 0).select("row", "owner", "repository", F.explode("spans").alias("span"))
    # One row per value and owner first, so that a value found everywhere is small early.
    spread = (
        single.groupBy(F.col("span.hash").alias("hash"), "owner")
        .agg(F.approx_count_distinct("repository").alias("repositories"))
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = single.join(spread, single["span.hash"] == spread["hash"]).withColumn(
        "live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    )
    order = F.array_position(F.array(*[F.lit(k) for k, *_ in CREDENTIALS], F.lit("opaque")), F.col("span.kind"))
    listed = (
        judged.where((F.col("span.kind") != "opaque") | F.col("live"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col("span.start").alias("start"), order.alias("order"), F.col("span.kind").alias("kind"),
            F.col("span.end").alias("end"), "owners", "repositories", "live",
        ))).alias("spans"))
    )
    shaped = F.transform("s.spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["owners"].alias("owners"), s["repositories"].alias("repositories"), s["live"].alias("live"),
    ))
    return found.alias("f").join(listed.alias("s"), "row", "left").select(
        F.col("f.id").alias(id), F.coalesce(shaped, F.array()).alias("spans")
    )


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span of an array of ``start, end`` structs, sorted by start, replaced by ``mark``.

    Spans that overlap are replaced together.
    """
    between = lambda a, end: F.substr(text, a["at"] + 1, end - a["at"])

    def step(a: Column, s: Column) -> Column:
        new = F.when(s["start"] >= a["at"], F.concat(a["out"], between(a, s["start"]), F.lit(mark))).otherwise(a["out"])
        return F.struct(new.alias("out"), F.greatest(a["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, step, lambda a: F.concat(a["out"], between(a, F.length(text))))
