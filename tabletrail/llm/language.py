"""Language identification by compression.

Text in a language compresses best after text of the same language. For every language
a dictionary of sample text is fitted; a document is compressed after each dictionary
with Zstandard and gets the language that leaves the fewest bytes. A document whose two
best languages are nearly equal is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Letters, with numbers such as ½ and Ⅷ, which isalpha tells apart.
_LETTERS = re.compile(r"[^\W\d_]+")
# Bytes of text compressed at a time, so that the dictionary counts for all of a long text.
_BLOCK = 8192
# Texts of fewer bytes are measured from several starting points, as whole bytes are too coarse.
_SHORT, _STARTS = 300, 8

Compressor = tuple[zstandard.ZstdCompressor, bytes]


def fit_dictionaries(
    docs: DataFrame, text: str = "text", lang: str = "lang", samples: int = 1024, sample_chars: int = 200
) -> dict[str, bytes]:
    """One dictionary per language, from labelled documents.

    Four passages of every labelled text compete for ``samples`` places per language;
    the passage with the smallest hash gets the place. All documents take part, each task
    keeps one passage per place, and a dictionary has at most ``samples * sample_chars``
    characters. Rows without text, letters or label are left out.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    part = F.explode(F.array(*[F.lit(i) for i in range(4)]))
    passages = rows.select("lang", "text", part.alias("part")).select(
        "lang",
        F.substr("text", (F.length("text") * F.col("part") / 4).cast("int") + 1, F.lit(sample_chars)).alias("passage"),
    )
    rank = F.xxhash64("passage")
    best = (
        passages.groupBy("lang", F.pmod(rank, F.lit(samples)).alias("place"))
        .agg(F.min(F.struct(F.xxhash64(rank).alias("rank"), "passage")).alias("best"))
        .select("lang", "place", "best.passage")
    )
    found: dict[str, list[tuple[int, str]]] = {}
    for row in best.collect():
        found.setdefault(row.lang, []).append((row.place, row.passage))
    return {k: _plain(" ".join(p for _, p in sorted(v))) for k, v in sorted(found.items())}


def _plain(text: str) -> bytes:
    return " ".join(text.lower().split()).encode("utf-8", "replace")


def compressors(dictionaries: dict[str, bytes]) -> dict[str, Compressor]:
    """A compressor per language, with its sample. Matches of four bytes are short enough for single syllables."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=18, hash_log=15, chain_log=15, search_log=3,
        target_length=8, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    out = {}
    for lang, sample in dictionaries.items():
        content = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=params)
        out[lang] = zstandard.ZstdCompressor(dict_data=content, compression_params=params), sample
    return out


def _by_words(data: bytes, by_lang: dict[str, Compressor]) -> tuple[str, float]:
    """For texts too short to compress: the language whose sample has their words most often."""
    words = re.findall(rb"[^ .,;:!?]+", data)
    counts = sorted(((sum(sample.count(b" %b " % w) for w in words), lang) for lang, (_, sample) in by_lang.items()), reverse=True)
    return counts[0][1], (counts[0][0] - counts[1][0]) / max(counts[0][0] + counts[1][0], 1)


def classify(text: str | None, by_lang: dict[str, Compressor]) -> tuple[str, float]:
    """The best language of a text and the share of bytes it saves against the second best."""
    if not text or not by_lang or not any(any(map(str.isalpha, m.group())) for m in _LETTERS.finditer(text)):
        return UNDETERMINED, 0.0
    data = _plain(text)
    if len(data) < _SHORT:
        blocks = [data[i:] for i in range(min(_STARTS, len(data)))]
    else:
        blocks = [data[i : i + _BLOCK] for i in range(0, len(data), _BLOCK)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, (c, _) in by_lang.items())
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    if sizes[0][0] == sizes[1][0] and len(data) < _SHORT:
        return _by_words(data, by_lang)
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1, the margin of :func:`classify`) for a text column.

    Whole texts are read. A null text, one without a letter, and every text when there are
    no dictionaries get ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        by_lang = compressors(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classify(t, by_lang) for t in texts], columns=["lang", "score"])

    # Otherwise Spark would classify every text again for a filter on the result.
    return predict.asNondeterministic()(text)


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = 0.002
) -> DataFrame:
    """``docs`` with a struct column ``language``: ``lang``, ``score`` and ``accepted``.

    ``accepted`` is false for undetermined texts and for those whose best language saves
    less than ``min_margin`` of the bytes of the second best. An earlier column named
    ``language`` is replaced.
    """
    found = docs.withColumn("language", language_of(F.col(text), dictionaries))
    sure = (F.col("language.lang") != UNDETERMINED) & (F.col("language.score") >= min_margin)
    return found.withColumn("language", F.col("language").withField("accepted", sure))
