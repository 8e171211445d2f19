"""Near-duplicate vectors by random hyperplanes.

The signs of a vector's products with random directions are a short code. Vectors at a
small angle often share a code, so several tables of codes together miss few of them.
Within a code, cosines are computed exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.llm.common import stored
from tabletrail.llm.components import connected_components
from tabletrail.llm.groups import may_meet, meetings, per_group, roots

# Vectors in a block; chance to miss a pair that lies exactly at the wanted cosine.
_BLOCK, MISSED = 1024, 1e-4


def table_shape(rows: int, cosine: float) -> tuple[int, int]:
    """Bits per code and number of tables.

    Codes grow by a bit when the rows double, which keeps the vectors per code alike at
    every size; the tables follow from the wanted recall.
    """
    bits = max(6, math.ceil(math.log2(max(rows, 1) / 32 + 1)))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(MISSED) / math.log1p(-same)))


def coded(vectors: DataFrame, id: str, embedding: str, bits: int, tables: int) -> DataFrame:
    """Columns ``id, class, codes, vector``; the last three are null for vectors that link with nothing."""
    rows = vectors.select(F.col(id).alias("id"), F.col(embedding).cast("array<double>").alias("vector"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = 2 ** np.arange(bits)
        for batch in batches:
            classes, codes, units = [], [], []
            for row in batch.column(1):
                v = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0)  # null components become nan
                top = np.abs(v).max(initial=0)
                if not top or not np.isfinite(top):
                    classes.append(None), codes.append(None), units.append(None)
                    continue
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng(len(v)).standard_normal((tables, bits, len(v)))
                v = v / top + 0.0  # neither overflow nor a negative zero
                unit = v / np.sqrt(v @ v)
                classes.append(hashlib.blake2b(v.tobytes(), digest_size=16).digest())
                codes.append(((planes[len(v)] @ unit > 0) @ powers).tolist())
                units.append(unit.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(classes, pa.binary()), pa.array(codes, pa.list_(pa.int64())),
                 pa.array(units, pa.binary())],
                ["id", "class", "codes", "vector"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(code, f"id {kind}, class binary, codes array<bigint>, vector binary")


def near_vectors(vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    Returns a row per row of ``vectors``: the id column, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id that links reach, itself included) and
    ``kept`` (whether it is that vector). Vectors of equal direction are compared once.
    Vectors that are null, empty or zero, or hold a null or non-finite component, link with
    nothing; nor do vectors of different lengths. Repeated rows link with each other. No
    link is below ``cosine``; a pair just at it is missed with probability ``MISSED``.
    Other columns are dropped.
    """
    bits, tables = table_shape(vectors.count(), cosine)
    rows = stored(coded(vectors, id, embedding, bits, tables), "vector-codes")
    classes = rows.where("class is not null").groupBy("class").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.first("codes").alias("codes"),
        F.first("vector").alias("vector"),
    )
    classes = stored(classes, "vector-classes")
    length = F.length("vector")
    spots = classes.select("class", length.alias("length"), F.posexplode("codes").alias("table", "code"))
    group = F.xxhash64("length", "table", "code")
    sizes = spots.groupBy(group.alias("group"), "table").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = spots.withColumn("group", group).join(
        sizes.select("group", F.ceil(F.col("members") / _BLOCK).alias("parts")), "group"
    )
    met = met.select("class", "table", F.explode(meetings(F.col("group"), F.col("parts"), F.col("class"))).alias("m"))
    met = met.select("class", "table", "m.*").join(classes.select("class", "n", "codes", "vector"), "class")

    nothing = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("links", pa.int64())]).empty_table()

    def compare(table: pa.Table) -> pa.Table:
        units = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(table), -1)
        linked = may_meet(table) & (units @ units.T >= cosine)
        a, b = np.nonzero(linked)
        if not len(a):
            return nothing
        number, codes = table["n"].to_numpy(), np.stack(table["codes"].to_numpy())
        new = np.ones(len(a), bool)
        for earlier in range(table["table"][0].as_py()):  # pairs that an earlier table has counted
            new &= codes[a, earlier] != codes[b, earlier]
        links = np.bincount(a[new], number[b[new]], len(table)).astype(np.int64)
        root = roots(linked)
        some = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
        return pa.table({"a": table["class"].take(some), "b": table["class"].take(root[some]), "links": links[some]})

    found = stored(per_group(met, compare, "a binary, b binary, links bigint"), "vector-links")
    parts = connected_components(found.select("a", "b"), "vector").withColumnRenamed("node", "class")
    direct = found.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    owned = classes.select("class", "first", "n").join(parts, "class", "left").join(direct, "class", "left")
    owned = owned.withColumn("component", F.coalesce("component", "class"))
    least = owned.groupBy("component").agg(F.min("first").alias("component_id"))
    known = owned.join(least, "component").select(
        "class", "component_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return rows.select("id", "class").join(known, "class", "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id).eqNullSafe(F.col("component_id")))
