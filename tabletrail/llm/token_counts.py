"""Counting the tokens of texts for a byte-level vocabulary without encoding them whole.

Such a tokenizer cuts a text into pre-tokens (a word with the space before it, a number, a
run of signs or of white space) and merges each by itself. Most pre-tokens of ordinary text
are entries of the vocabulary that encode as exactly one token. These entries are found once,
by encoding every entry alone, so a task only looks most pre-tokens up. The merge table is
used for the others, once for each different one.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The printable character that stands for each byte in byte-level vocabularies: its own where
# it has one, the others in order from 256.
_PRINTED = (*range(33, 127), *range(161, 173), *range(174, 256))
_SHOWN = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
# How byte-level vocabularies cut a text into pre-tokens.
_PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pre-tokens never reach from other characters into white space.
_BEFORE_SPACE = regex.compile(r"\S(?=\s)")
# A space between white space, which is a pre-token with its neighbours, not with a word.
_LONG_SPACE = regex.compile(r"\s (?:\s|\Z)")
# Characters of a long text that are cut into pre-tokens at a time.
_STEP = 1 << 20
# Words a worker remembers beside the whole tokens, and how long they may be.
_REMEMBERED, _LONGEST = 1 << 19, 64


def whole_tokens(tokenizer: Tokenizer) -> tuple[str, ...]:
    """The entries of the vocabulary that are a single token when they are encoded alone."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = sorted(tokenizer.get_vocab().values())
    entries = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    alone = tokenizer.encode_batch(entries, add_special_tokens=False)
    return tuple(e for i, e, found in zip(ids, entries, alone, strict=True) if found.ids == [i] and e not in special)


def _newer_letters() -> str:
    """Letters and numbers of later Unicode versions than the one that tokenizers know.

    ``regex`` takes them for letters and numbers, tokenizers for signs.
    """
    known = regex.compile(r"[\p{L}\p{N}]")
    unassigned = (chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn")
    return "".join(c for c in unassigned if known.match(c))


class TokenCounts(dict):
    """Tokens per word, counted with the space before it.

    Starts with 1 for every whole token. A word with signs or line breaks in it, or one that
    is no whole token, is counted on first use.
    """

    def __init__(self, tokenizer: Tokenizer, whole: tuple[str, ...], newer: str) -> None:
        self.tokenizer, self.whole, self.newer = tokenizer, frozenset(whole), frozenset(newer)
        super().__init__((e[1:], 1) for e in whole if e[0] == " ")
        self.full = len(self) + _REMEMBERED
        special = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def pre_tokens(self, text: str) -> int:
        """Tokens of a text, pre-token by pre-token."""
        merge = self.tokenizer.model.tokenize
        return sum(
            1 if p in self.whole else len(merge(p.encode().decode("latin-1").translate(_SHOWN))) for p in _PRE_TOKEN.findall(text)
        )

    def __missing__(self, word: str) -> int:
        if word[-1:] in (",", ".") and word[-2:-1].isascii() and word[-2:-1].isalpha():
            n = self[word[:-1]] + self.pre_tokens(word[-1])
        else:
            n = self.pre_tokens(f" {word}")
        if len(word) <= _LONGEST:
            if len(self) >= self.full:
                self.clear()
            self[word] = n
        return n

    def of(self, text: str) -> int:
        """Tokens of a whole text."""
        if (self.special and self.special.search(text)) or not (text.isascii() or self.newer.isdisjoint(text)):
            return self.merged(text)
        n = start = 0
        while start < len(text):
            cut = _BEFORE_SPACE.search(text, start + _STEP) if len(text) > start + _STEP else None
            part = text[start : cut.end() if cut else len(text)]
            start += len(part)
            if _LONG_SPACE.search(part):
                n += self.pre_tokens(part)
            else:
                first, *words = part.split(" ")
                n += self.pre_tokens(first) + sum(map(self.__getitem__, words))
        return n


@lru_cache(maxsize=1)
def _token_counts(vocabulary: str, whole: tuple[str, ...], newer: str) -> TokenCounts:
    """What a worker process remembers from task to task."""
    return TokenCounts(Tokenizer.from_str(vocabulary), whole, newer)


def count_tokens(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text, as encoding it whole with the tokenizer would give them.

    Returns the id column, ``n_bytes`` (UTF-8) and ``n_tokens``; other columns are dropped.
    A null text counts as empty and has no tokens. Repeated rows each get their count.
    Special tokens written in a text count as one token each, and none are added. Texts of
    any length are counted whole, in steps. The vocabulary must be a byte-level one that
    puts no space before a text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    whole, newer = whole_tokens(Tokenizer.from_str(vocabulary)), _newer_letters()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _token_counts(vocabulary, whole, newer)
        for batch in batches:
            n = pa.array([counts.of(t.as_py() or "") for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n], ["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    rows = docs.select(F.col(id).alias("id"), size.alias("n_bytes"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id)
