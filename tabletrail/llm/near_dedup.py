"""Near-duplicate texts by an inverted join of MinHash signatures.

A text is its set of word runs. Each set gets a signature of hashed minima, and two sets
agree in a coordinate with the probability of their similarity. Sets are posted under
their coordinate values. Two sets that agree in enough coordinates must meet under one of
the rarest values of both, so only this prefix is posted, and the long lists of common
values are skipped. Lists with the same members are merged. Under each value, agreements
are counted, and sets with a partner above the threshold are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.llm.common import mixed, shingle_hashes, steps, stored, text_bytes, word_hashes
from tabletrail.llm.components import connected_components
from tabletrail.llm.groups import may_meet, meetings, per_group, roots

COORDINATES = 32
# Agreements a pair must reach. Sets of similarity 0.8 stay below it once in 30,000 pairs.
MATCHES = 16
# Bounds of a block: set members and sets.
_BLOCK_MEMBERS, _BLOCK_SETS = 1 << 18, 1024

_SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64))
_FACTORS = mixed(np.arange(101, COORDINATES + 101, dtype=np.uint64)) | np.uint64(1)


def signature(members: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each coordinate's hash function."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    with np.errstate(over="ignore"):
        for low in range(0, len(members), 4096):
            part = members[low : low + 4096]
            least = np.minimum(least, ((part[None, :] ^ _SEEDS[:, None]) * _FACTORS[:, None]).min(1))
        return mixed(least + _SEEDS)  # equal values of different coordinates become different keys


def text_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed word runs of every text; a null text has an empty set."""
    data, offsets = text_bytes(column)
    for low, high in steps(offsets):
        words, first = word_hashes(data, offsets[low : high + 1], lower=True)
        for i in range(high - low):
            yield np.unique(shingle_hashes(words[first[i] : first[i + 1]], shingle_words))


def _class(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame, id: str, text: str, shingle_words: int) -> DataFrame:
    """Columns ``id, n_shingles, class, keys, marks``; texts with equal sets share a class.

    ``keys`` are the coordinate values, ``marks`` their lowest 16 bits in one short string.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, keys = [], [], []
            for members in text_sets(batch.column(1), shingle_words):
                sizes.append(len(members))
                classes.append(_class(members) if len(members) else None)
                keys.append(signature(members).view(np.int64) if len(members) else None)
            marks = [None if k is None else k.astype(np.uint16).tobytes() for k in keys]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                ["id", "n_shingles", "class", "keys", "marks"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {kind}, n_shingles bigint, class binary, keys array<bigint>, marks binary")


def _postings(classes: DataFrame) -> DataFrame:
    """Columns ``class, n_shingles, key``: every set under the rarest of its coordinate values."""
    coordinates = classes.select("class", "n_shingles", F.explode("keys").alias("key"))
    shared = coordinates.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = (
        coordinates.join(shared, "key")
        .groupBy("class", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
        .where(F.size("keys") >= MATCHES)
    )
    # Values that no other set has are the rarest of all, so they fill the prefix first.
    prefix = F.explode(F.expr(f"slice(keys.key, 1, size(keys) - {MATCHES - 1})"))
    return stored(ranked.select("class", "n_shingles", prefix.alias("key")), "near-postings")


def _distinct(postings: DataFrame, key: str) -> DataFrame:
    """Columns ``key, n, members`` of the lists with two or more sets, one of each that are equal."""
    return (
        postings.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("members"),
             F.bit_xor(F.xxhash64("class")).alias("x"), F.bit_xor(F.xxhash64("class", "n_shingles")).alias("y"))
        .where("n > 1")
        .groupBy("n", "members", "x", "y")
        .agg(F.min(key).alias(key))
    )


def _candidates(classes: DataFrame) -> DataFrame:
    """Columns ``class, groups``: where each set is compared in full with those it often agrees with."""
    postings = _postings(classes)
    parts = F.greatest(F.ceil(F.col("members") / _BLOCK_MEMBERS), F.ceil(F.col("n") / _BLOCK_SETS))
    met = postings.join(_distinct(postings, "key").select("key", parts.alias("parts")), "key")
    met = met.select("class", "n_shingles", F.explode(meetings(F.col("key"), F.col("parts"), F.col("class"))).alias("m"))
    met = met.join(classes.select("class", "marks"), "class").select("class", "n_shingles", "m.*", "marks")

    def count(table: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint16).reshape(-1, COORDINATES)
        near = may_meet(table) & agreeing(marks)
        some = np.flatnonzero(near.any(0))
        name = "/".join(str(table[k][0].as_py()) for k in ("group", "low", "high"))
        root = roots(near)[some]
        groups = {r: xxhash.xxh3_64_intdigest(f"{name}/{r}") - (1 << 63) for r in set(root.tolist())}
        found = table.select(["class", "n_shingles"]).take(pa.array(some))
        return found.append_column("group", pa.array([groups[r] for r in root.tolist()], pa.int64()))

    close = stored(per_group(met, count, "class binary, n_shingles bigint, group bigint"), "near-close")
    return close.join(_distinct(close, "group").select("group"), "group").groupBy("class").agg(
        F.collect_list("group").alias("groups")
    )


def agreeing(marks: np.ndarray) -> np.ndarray:
    """Which pairs of signatures agree in at least ``MATCHES`` coordinates."""
    agreed = np.zeros((len(marks), len(marks)), np.uint8)
    for k in range(COORDINATES):
        agreed += marks[:, k, None] == marks[None, :, k]
    return agreed >= MATCHES


def _links(docs: DataFrame, candidates: DataFrame, id: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """Columns ``a, b``: classes linked through pairs that share ``percent`` of their union.

    ``candidates`` has ``first, class, groups``.
    """
    rows = docs.select(F.col(id).alias("first"), F.col(text).alias("text"))
    texts = rows.join(candidates, "first").select("text", "class", "groups")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                m.tobytes() if _class(m) == c.as_py() else None  # another text under the same id
                for m, c in zip(text_sets(batch.column(0), shingle_words), batch.column(1), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), *batch.columns[1:]], ["set", "class", "groups"])

    sets = texts.mapInArrow(expand, "set binary, class binary, groups array<bigint>").where("set is not null")

    def confirm(table: pa.Table) -> pa.Table:
        classes = table["class"].to_pylist()
        found = roots(similar([np.frombuffer(s.as_py(), np.uint64) for s in table["set"]], percent))
        some = np.flatnonzero(found != np.arange(len(found)))
        return pa.table({
            "a": pa.array([classes[i] for i in some], pa.binary()), "b": pa.array([classes[found[i]] for i in some], pa.binary())
        })

    return per_group(sets.select("class", "set", F.explode("groups").alias("group")), confirm, "a binary, b binary", ("group",))


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share ``percent`` of their union."""
    sizes, shared = np.array([len(s) for s in sets]), intersections(sets)
    linked = np.zeros(shared.shape, bool)
    for i, row in enumerate(shared):  # by row, to hold one matrix only
        linked[i] = 100 * row.astype(np.int64) >= percent * (sizes[i] + sizes - row)
    np.fill_diagonal(linked, False)
    return linked


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    n = len(sets)
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    begins = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    counts = np.diff(np.append(begins, len(values)))
    shared = np.zeros((n, n), np.int32)
    few_limit = n // 32 if n > 64 else 1
    common = counts > few_limit
    for few in range(2, few_limit + 1):  # members that few sets have: pair by pair
        at = begins[counts == few]
        for i in range(few if len(at) else 0):
            for j in range(i + 1, few):
                np.add.at(shared, (owner[at + i], owner[at + j]), 1)
    shared += shared.T
    begins, counts = begins[common], counts[common]
    for low in range(0, len(begins), 1024):  # the others: a product of membership matrices
        size = counts[low : low + 1024]
        column = np.repeat(np.arange(len(size)), size)
        rows = np.repeat(begins[low : low + 1024], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        has = np.zeros((n, len(size)), np.float32)
        has[owner[rows], column] = 1
        shared += (has @ has.T).astype(np.int32)
    return shared


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group texts whose sets of ``shingle_words``-word runs have at least this Jaccard similarity.

    Returns a row per row of ``docs``: the id column, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id that links reach, itself included) and ``kept`` (whether
    it is that document). Letters A-Z count as lower-case. A text with fewer words is one
    run of all of them; one without words, or null, has an empty set and no links. Texts
    with equal sets are compared once. Repeated rows of the smallest id are all kept, rows
    without an id keep to themselves unless linked, and other columns are dropped.
    """
    signed = stored(signatures(docs, id, text, shingle_words), "near-signatures")
    classes = signed.where("class is not null").groupBy("class").agg(
        F.min("id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"),
        F.first("marks").alias("marks"),
    )
    classes = stored(classes, "near-classes")
    candidates = classes.select("class", "first").join(_candidates(classes), "class")
    links = _links(docs, candidates, id, text, shingle_words, round(100 * similarity))
    parts = connected_components(links, "near")
    owned = classes.select("class", "first").join(parts.withColumnRenamed("node", "class"), "class", "left")
    owned = owned.select("class", "first", F.coalesce("component", "class").alias("component"))
    least = owned.groupBy("component").agg(F.min("first").alias("component_id"))
    found = owned.join(least, "component").select("class", "component_id")
    return signed.join(found, "class", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col(id).eqNullSafe(F.col("component_id")))
