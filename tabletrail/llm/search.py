"""Ranked lexical search: the best documents for every item of a query set.

The terms of the items are dealt to owners, the rarest terms to the first. Documents lie in
shards, and in each shard a bundle per item carries the scores that documents have so far
from owner to owner. An owner adds what its own terms contribute, in whole numbers, so the
order of adding doesn't matter. Behind the last owner every shard names its best documents
for an item, and the best of these are the result.

A bundle is thinned out on its way, without a change to the result: a document stays behind
when all terms still to come could not lift it to the tenth place of its own shard. As the
rarest terms weigh most, this holds for most documents after the first owner.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.llm.common import STEP_BYTES, steps, stored, text_bytes, word_hashes

OWNERS = 4
# Documents of a shard (a power of two) and items that are ranked in one pass.
SHARD_BITS = 12
BLOCK_ITEMS = 1024
# Terms of the items up to which documents store only these; beyond, they store all of theirs.
FILTER_TERMS = 1 << 20
# More than what a term of weight 1 can add to a score.
_MOST = 1_000_000

# Bytes of terms: ASCII digits and letters, and all that is not ASCII.
_BYTES = np.arange(256)
_IN_TERM = (_BYTES >= 128) | np.isin(_BYTES, [*b"0123456789"]) | ((_BYTES | 32 >= 97) & (_BYTES | 32 <= 122) & (_BYTES >= 65))


def _terms(df: DataFrame, id: str, text: str, only: np.ndarray | None = None) -> DataFrame:
    """Per row with a term: its id, ``n`` terms, and the different ones as ``terms`` with ``times``.

    A term is stored as a 64-bit hash. ``only`` keeps those it holds, in ascending order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for low, high in steps(offsets, STEP_BYTES):
                found, first = word_hashes(data, offsets[low : high + 1], True, _IN_TERM)
                found, n = found.view(np.int64), np.diff(first)
                row = np.repeat(np.arange(high - low), n)
                if only is not None:
                    known = only[np.minimum(np.searchsorted(only, found), len(only) - 1)] == found if len(only) else found != found
                    row, found = row[known], found[known]
                order = np.lexsort((found, row))
                row, found = row[order], found[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
                at = np.flatnonzero(new)
                times = np.diff(np.append(at, len(row))).astype(np.int32)
                bounds = pa.array(np.searchsorted(row[at], np.arange(high - low + 1)).astype(np.int32))
                out = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(n, pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(found[at])), pa.ListArray.from_arrays(bounds, pa.array(times))],
                    ["id", "n", "terms", "times"],
                )
                yield out.filter(pa.array(n > 0))

    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n bigint, terms array<bigint>, times array<int>")


class _Query:
    """The terms of a block of items: weight, owner and items of each."""

    def __init__(self, items: list[tuple[int, list[int]]], holding: dict[int, int], n_docs: int) -> None:
        pairs = sorted((t, i) for i, terms in items for t in terms if t in holding)
        terms = np.array([t for t, _ in pairs], np.int64)
        self.terms, first = np.unique(terms, return_index=True)
        self.items = np.split(np.array([i for _, i in pairs], np.int64), first[1:])
        counts = [holding[t] for t in self.terms.tolist()]
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in counts], np.int64)
        # The rarest terms come first, and all owners hold about as many postings.
        order = np.argsort(counts, kind="stable")
        load = np.cumsum(np.array(counts, np.int64)[order])
        self.owner = np.empty(len(counts), np.int64)
        self.owner[order] = np.minimum((load - 1) * OWNERS // max(load[-1:].sum(), 1), OWNERS - 1)
        self.n_items = len(items)

    def to_come(self, owner: int) -> np.ndarray:
        """More than the owners after this one can add to a score, per item."""
        most = np.zeros(self.n_items, np.int64)
        for t in np.flatnonzero(self.owner > owner):
            most[self.items[t]] += self.weights[t] * _MOST
        return most


def _postings(docs: DataFrame, query: _Query, n_docs: int, n_terms: int) -> DataFrame:
    """Per document and owner, what each of the owner's terms adds to a score.

    The last owner gets a row of every document, as it is the one that needs their ids.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            terms = lists.flatten().to_numpy()
            times = batch.column(4).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            at = np.minimum(np.searchsorted(query.terms, terms), max(len(query.terms) - 1, 0))
            known = query.terms[at] == terms if len(query.terms) else np.zeros(len(terms), bool)
            row, at, times = row[known], at[known], times[known]
            damping = 10 + 90 * batch.column(2).to_numpy() * n_docs // n_terms
            gain = query.weights[at] * (1_000_000_000 * times // (1000 * times + 8 * damping[row]))
            for owner in range(OWNERS):
                mine = query.owner[at] == owner
                bounds = np.searchsorted(row[mine], np.arange(len(batch) + 1)).astype(np.int32)
                out = pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), owner, np.int32)), batch.column(0), batch.column(1),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(at[mine].astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(gain[mine]))],
                    ["owner", "row", "id", "terms", "gains"],
                )
                yield out if owner == OWNERS - 1 else out.filter(pa.array(np.diff(bounds) > 0))

    kind = docs.schema["id"].dataType.simpleString()
    weighed = docs.select("row", "id", "n", "terms", "times").mapInArrow(
        weigh, f"owner int, row bigint, id {kind}, terms array<int>, gains array<bigint>"
    )
    return weighed.withColumn("shard", F.shiftright("row", SHARD_BITS))


def _visit(query: _Query, owner: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with the bundles of a shard, given the shard's postings of its terms."""
    last, to_come = owner == OWNERS - 1, query.to_come(owner)

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        scores = np.zeros((query.n_items, 1 << SHARD_BITS), np.int64)
        carried = np.ones(scores.shape, bool)
        items = bundles["item"].to_numpy()
        carried[items] = bundles["open"].to_numpy()[:, None]  # whether documents without a score may still get one
        spots = bundles["spots"].combine_chunks()
        items, spots = np.repeat(items, np.diff(spots.offsets.to_numpy())), spots.flatten().to_numpy()
        scores[items, spots], carried[items, spots] = bundles["scores"].combine_chunks().flatten().to_numpy(), True

        spot = postings["row"].to_numpy() & (1 << SHARD_BITS) - 1
        lists = postings["terms"].combine_chunks()
        row = np.repeat(spot, np.diff(lists.offsets.to_numpy()))
        terms, gains = lists.flatten().to_numpy(), postings["gains"].combine_chunks().flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        found, first = np.unique(terms[order], return_index=True)
        for term, at in zip(found.tolist(), np.split(order, first[1:])):
            scores[np.ix_(query.items[term], row[at])] += gains[at]
        scores[~carried] = 0

        place = min(k, scores.shape[1])
        bar = np.partition(scores, -place, axis=1)[:, -place]
        if not last:
            keep = (scores > 0) & (scores + to_come[:, None] >= bar[:, None])
            n = keep.sum(axis=1)
            bounds = pa.array(np.append(0, np.cumsum(n)).astype(np.int32))
            return pa.table({
                "shard": pa.array(np.full(query.n_items, postings["shard"][0].as_py() if len(postings) else bundles["shard"][0].as_py())),
                "item": pa.array(np.arange(query.n_items)), "open": pa.array(to_come >= bar),
                "spots": pa.ListArray.from_arrays(bounds, pa.array(np.nonzero(keep)[1].astype(np.int32))),
                "scores": pa.ListArray.from_arrays(bounds, pa.array(scores[keep])),
            })
        items, spots = np.nonzero((scores > 0) & (scores >= bar[:, None]))
        best = np.lexsort((spots, -scores[items, spots], items))
        items, spots = items[best], spots[best]
        good = np.arange(len(items)) - np.searchsorted(items, items) < k
        items, spots = items[good], spots[good]
        where = np.zeros(scores.shape[1], np.int64)
        where[spot] = np.arange(len(spot))
        return pa.table({"item": items, "id": postings["id"].take(pa.array(where[spots])), "score": scores[items, spots]})

    return add


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents for every item: ``item_id, rank, doc_id, score``.

    A term is a longest run of ASCII letters and digits and of characters beyond ASCII, with
    A-Z lower-cased. With N documents that have terms, L terms in them all, n terms in a
    document, df documents that hold a term and tf of its occurrences in one, a term weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))), and a document scores the sum of
    w * (10^9 tf div (1000 tf + 8 m)) over the item's different terms, where m is
    10 + (90 n N) div L. All of it is 64-bit integers.

    Documents that score 0 are left out, so an item may have fewer than ``k`` rows, or none.
    Equal scores go by ascending ``doc_id``, null first. Null and empty texts have no terms.
    Repeated rows count and rank as documents, or items, of their own. Other columns are
    dropped. Items are taken in blocks of ``BLOCK_ITEMS``, each of which meets all documents.
    """
    asked = _terms(items, item_id, item_text).withColumn("row", F.monotonically_increasing_id())
    asked = stored(asked.select("row", "id", "terms"), "search-items")
    different = asked.select(F.explode("terms").alias("term")).distinct()
    few = different.limit(FILTER_TERMS + 1).toArrow()["term"].to_numpy()
    only = np.sort(few) if len(few) <= FILTER_TERMS else None
    found = _terms(docs, id, text, only).sortWithinPartitions("id")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "search-terms")
    n_docs, n_terms = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = stored(found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")), "search-df")

    n_blocks = -(-asked.count() // BLOCK_ITEMS)
    block = F.pmod(F.xxhash64("row"), F.lit(max(n_blocks, 1)))
    kinds = found.schema["id"].dataType.simpleString()
    ranked = []
    for i in range(n_blocks if n_docs else 0):
        chosen = asked.where(block == i)
        rows = chosen.collect()
        terms = chosen.select(F.explode("terms").alias("term")).distinct()
        counts = {r.term: r.df for r in holding.join(terms, "term").collect()}
        query = _Query([(j, r.terms) for j, r in enumerate(rows)], counts, n_docs)
        postings = stored(_postings(found, query, n_docs, n_terms), "search-postings")
        bundles = docs.sparkSession.createDataFrame([], _BUNDLE)
        for owner in range(OWNERS):
            given = postings.where(F.col("owner") == owner).groupBy("shard")
            out = _BUNDLE if owner < OWNERS - 1 else f"item bigint, id {kinds}, score bigint"
            bundles = bundles.groupBy("shard").cogroup(given).applyInArrow(_visit(query, owner, k), out)
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("id"))
        bundles = bundles.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame([(j, r.id) for j, r in enumerate(rows)], f"item bigint, name {_kind(asked)}")
        ranked.append(bundles.join(names, "item").select(F.col("name").alias(item_id), "rank", F.col("id").alias(id), "score"))
    if not ranked:
        return docs.sparkSession.createDataFrame([], f"`{item_id}` {_kind(asked)}, rank int, `{id}` {kinds}, score bigint")
    whole = ranked[0]
    for part in ranked[1:]:
        whole = whole.union(part)
    return whole


_BUNDLE = "shard bigint, item bigint, open boolean, spots array<int>, scores array<bigint>"


def _kind(df: DataFrame) -> str:
    return df.schema["id"].dataType.simpleString()
