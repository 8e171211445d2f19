"""Tokenizing documents and packing them into sequences of a fixed length.

Packing is a grouping genetic algorithm: a solution is a set of sequences, each a group
of pieces. Crossover copies whole well-filled sequences from one parent into the other,
drops the groups that would hold a piece twice, and puts the displaced pieces where they
leave the least room. Solutions evolve on islands, several for every shard of pieces;
then each shard's elites meet and evolve together. Sequences that stay badly filled are
opened, and their pieces go through the same steps again in new shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabletrail.llm.common import STEP_BYTES, steps, stored, text_bytes

# Words whose token ids a task remembers; it forgets all of them when there are more.
_REMEMBERED = 1 << 19
# Pieces evolved together in one group, and islands for each such group.
SHARD_PIECES = 4096
ISLANDS = 3

# The printable character that stands for each byte in byte-level vocabularies.
_KEPT = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SHOWN = {b: chr(b) for b in _KEPT} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in set(_KEPT))
}


class WordIds(dict):
    """Token ids of single words as little-endian 32-bit bytes, computed once per word.

    White space separates tokens in vocabularies with word ends, so the ids of a text are
    those of its words in order. Only plain words of Latin letters go straight to the
    merge table; all else passes through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        text = word.decode("utf-8")
        if len(text) > 1 and text[-1] in ".," and text[-2].isascii() and text[-2].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif text.isalpha() and max(text) < "Ā":
            shown = "".join(_SHOWN[b] for b in text.lower().encode())
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(shown)], "<u4").tobytes()
        else:
            ids = self.encode(text)
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        if b"<|" in text:  # special tokens are matched before letters are lowered
            return self.encode(text.decode("utf-8"))
        return b"".join(map(self.__getitem__, text.lower().split()))


def token_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, id: str = "doc_id", text: str = "text", end_id: int = 0
) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length``.

    A document's ids are followed by ``end_id``; a null text counts as empty, so it is one
    piece with that id alone. Returns the id column and ``piece`` (from 0), ``start`` (ids
    of the document before the piece), ``length`` and ``ids`` (little-endian unsigned
    32-bit). Documents no longer than ``length`` are never cut. Repeated rows are pieces
    of their own; other columns are dropped. The vocabulary must have word ends and lower
    its letters.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(Tokenizer.from_str(vocabulary))
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            whole = data.tobytes()
            for low, high in steps(offsets, 4 * STEP_BYTES):
                row, piece, start, size, ids = [], [], [], [], []
                for i in range(low, high):
                    found = words.of(whole[offsets[i] : offsets[i + 1]]) + end
                    for k, at in enumerate(range(0, len(found), 4 * length)):
                        part = found[at : at + 4 * length]
                        row.append(i), piece.append(k), start.append(at // 4), size.append(len(part) // 4)
                        ids.append(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids binary")
    return out.withColumnRenamed("id", id)


class _Packer:
    """Best-fit packing of pieces with given lengths into bins of one capacity."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: int) -> None:
        self.lengths = lengths.tolist()
        self.capacity = capacity
        self.random = np.random.default_rng(seed)

    def fit(self, bins: list[list[int]], rest: list[int]) -> list[list[int]]:
        """Add the pieces of ``rest``, longest first, each where it leaves the least room."""
        room: dict[int, list[int]] = {}
        open_rooms = 0  # bit r is set when a bin with room r exists
        for b, pieces in enumerate(bins):
            left = self.capacity - sum(self.lengths[p] for p in pieces)
            room.setdefault(left, []).append(b)
            open_rooms |= 1 << left
        for p in sorted(rest, key=self.lengths.__getitem__, reverse=True):
            size = self.lengths[p]
            fitting = open_rooms >> size
            if fitting:
                left = size + (fitting & -fitting).bit_length() - 1
                b = room[left].pop()
                if not room[left]:
                    open_rooms &= ~(1 << left)
                bins[b].append(p)
                left -= size
            else:
                b, left = len(bins), self.capacity - size
                bins.append([p])
            room.setdefault(left, []).append(b)
            open_rooms |= 1 << left
        return bins

    def fill(self, pieces: list[int]) -> int:
        return sum(self.lengths[p] for p in pieces)

    def worth(self, bins: list[list[int]]) -> float:
        """Mean squared fill: fewer bins first, then few nearly empty ones beside full ones."""
        return sum((self.fill(b) / self.capacity) ** 2 for b in bins) / max(len(bins), 1)

    def cross(self, into: list[list[int]], source: list[list[int]]) -> list[list[int]]:
        """Inject the best-filled bins of one parent into the other."""
        fills = np.array([self.fill(b) for b in source])
        good = np.flatnonzero(fills >= np.quantile(fills, 0.5))
        chosen = [list(source[i]) for i in good[self.random.random(len(good)) < 0.5]]
        taken = {p for b in chosen for p in b}
        displaced = []
        for b in into:
            if taken.isdisjoint(b):
                chosen.append(list(b))
            else:
                displaced += [p for p in b if p not in taken]
        return self.fit(chosen, displaced)

    def opened(self, bins: list[list[int]]) -> list[list[int]]:
        """Mutation: take the worst bins and a few others apart and pack their pieces again."""
        fills = np.array([self.fill(b) for b in bins])
        apart = (fills < np.quantile(fills, 0.05)) | (self.random.random(len(bins)) < 0.1)
        rest = [p for b, a in zip(bins, apart, strict=True) if a for p in b]
        self.random.shuffle(rest)
        half = len(rest) // 8  # a few pieces are placed out of order, so that solutions differ
        kept = self.fit([list(b) for b, a in zip(bins, apart, strict=True) if not a], rest[:half])
        return self.fit(kept, rest[half:])

    def evolve(self, population: list[list[list[int]]], generations: int) -> list[list[int]]:
        """The best solution after some generations; stops when no bin can be saved."""
        least = -(-sum(self.lengths) // self.capacity)
        population = sorted(population, key=self.worth, reverse=True)
        for _ in range(generations):
            if len(population[0]) <= least:
                break
            first, second = self.random.choice(len(population), 2, replace=False)
            child = self.cross(population[first], population[second])
            if self.random.random() < 0.5:
                child = self.opened(child)
            population = sorted([*population, child], key=self.worth, reverse=True)[: len(population)]
        return population[0]


def _bins_of(groups: np.ndarray) -> list[list[int]]:
    order = np.argsort(groups, kind="stable")
    cuts = np.flatnonzero(np.diff(groups[order])) + 1
    return [x.tolist() for x in np.split(order, cuts)]


def _evolved(pieces: DataFrame, capacity: int, generations: int, job: str) -> DataFrame:
    """Columns ``key, length, shard, sequence``: every shard packed on islands, then by its elites."""

    def island(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "key"], ignore_index=True)
        packer = _Packer(rows["length"].to_numpy(), capacity, key[0] * ISLANDS + key[1])
        first = packer.fit([], list(range(len(rows))))
        best = packer.evolve([first, *(packer.opened(first) for _ in range(3))], generations)
        return _placed(rows, best)

    def meet(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["island", "length", "key"], ignore_index=True)
        elites = [g["sequence"].to_numpy() for _, g in rows.groupby("island")]
        rows = rows[rows["island"] == 0].reset_index(drop=True)
        packer = _Packer(rows["length"].to_numpy(), capacity, key[0])
        return _placed(rows, packer.evolve([_bins_of(x) for x in elites], generations))

    def _placed(rows: pd.DataFrame, bins: list[list[int]]) -> pd.DataFrame:
        sequence = np.empty(len(rows), np.int64)
        for b, members in enumerate(bins):
            sequence[members] = b
        return rows.assign(sequence=sequence)

    islands = pieces.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])))
    kind = "key bigint, length bigint, shard int, island int, sequence bigint"
    elites = islands.groupBy("shard", "island").applyInPandas(island, kind)
    return stored(elites.groupBy("shard").applyInPandas(meet, kind).drop("island"), job)


def pack(pieces: DataFrame, key: str, length: str, capacity: int = 2048, generations: int = 12) -> DataFrame:
    """Place pieces in sequences of at most ``capacity`` tokens.

    ``key`` is a unique bigint per row; lengths are 1 to ``capacity``. Returns the key
    column, ``sequence_id`` and ``offset`` (the place in the sequence, without gaps from
    0). An empty table gives an empty one. Groups have about ``SHARD_PIECES`` pieces
    whatever the size of the table.
    """
    rows = pieces.select(F.col(key).alias("key"), F.col(length).cast("bigint").alias("length"))
    full = rows.where(F.col("length") >= capacity).select("key", (-F.col("key") - 1).alias("sequence_id"), "length")
    rest, done = rows.where(F.col("length") < capacity), []
    for level in range(3):
        shards = max(1, round(rest.count() / SHARD_PIECES))
        sharded = rest.withColumn("shard", F.pmod(F.xxhash64("key", F.lit(level)), F.lit(shards)).cast("int"))
        found = _evolved(sharded, capacity, generations, f"packing-{level}")
        found = found.withColumn("sequence_id", (F.lit(level) * F.lit(1 << 40) + F.col("shard")) * (1 << 20) + F.col("sequence"))
        if shards == 1 or level == 2:
            done.append(found)
            break
        fills = found.groupBy("sequence_id").agg(F.sum("length").alias("fill"))
        loose = fills.where(F.col("fill") < 0.98 * capacity).select("sequence_id")
        done.append(found.join(loose, "sequence_id", "left_anti"))
        rest = found.join(loose, "sequence_id", "left_semi").select("key", "length")
    placed = full
    for part in done:
        placed = placed.unionByName(part.select("key", "sequence_id", "length"))
    order = Window.partitionBy("sequence_id").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(F.col("key").alias(key), "sequence_id", (F.sum("length").over(order) - F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents and say where each piece goes.

    Returns the id column, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the piece's
    ids), ``sequence_id`` and ``offset``; see :func:`token_pieces` and :func:`pack`.
    """
    pieces = token_pieces(docs, tokenizer_file, length, id, text).withColumn("key", F.monotonically_increasing_id())
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pieces.join(pack(pieces, "key", "length", length), "key").drop("key")


def packed_sequences(pieces: DataFrame, places: DataFrame, key: str, ids: str = "ids") -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and its token ids in order."""
    parts = pieces.select(key, F.col(ids).alias("ids")).join(places, key)
    ordered = parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.expr("aggregate(parts, cast('' as binary), (a, p) -> concat(a, p.ids))")
    return ordered.select("sequence_id", joined.alias("ids"))
