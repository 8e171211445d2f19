"""Ranked search, dataset manifests and token counts, held against plain Python versions."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabletrail.llm import manifest, queries, search, token_counts
from tests.conftest import data_root
from tests.llm import brute
from tests.llm.test_queries import result, table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def byte_level() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ranked_documents(spark, base):
    got = result(queries.ranked_documents(spark, base), "item_id", "rank", "doc_id", "score")
    assert got == Counter(brute.ranked(table(base, "documents", "doc_id", "text"), table(base, "benchmark", "item_id", "text")))


def test_dataset_manifest(spark, base):
    got = result(queries.dataset_manifest(spark, base), "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    rows = []
    for i, source, lang, n, text in table(base, "documents", "doc_id", "source", "lang", "n_chars", "text"):
        damaged = text.replace("\n", "") if text is not None and i is not None and zlib.crc32(str(i).encode()) % 2 == 0 else text
        rows.append((i, source, brute.leaf((i, source, lang, n, text)), brute.leaf((i, source, lang, n, damaged))))
    assert got == Counter(brute.manifest(rows))
    assert {v for *_, v in got} == {True, False}


def test_document_tokens(spark, base, byte_level):
    got = result(queries.document_tokens(spark, base), "doc_id", "n_bytes", "n_tokens", "over_limit")
    whole = Tokenizer.from_file(byte_level)
    want = Counter()
    for i, text in table(base, "documents", "doc_id", "text"):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        want[i, len((text or "").encode()), n, n > 512] += 1
    assert got == want


# Texts made up for these tests.
DOCS = [(1, "Red fox, red DEN", "a"), (1, "Red fox, red DEN", "a"), (2, "red", None), (3, None, "a"), (4, "", "b"), (5, " .,-", ""),
        (None, "fox fox été", "b"), (7, "ÉTÉ été fox_den 12", "a"), (8, "red fox " * 60_000, "b")]
CLASHES = ("row", "n", "terms", "id", "shard", "item", "rank", "score", "tree", "at", "size", "node", "place", "root", "n_tokens")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id bigint, text string, source string").withColumns({c: F.lit("x") for c in CLASHES})


def test_search_of_odd_rows(spark, docs, monkeypatch):
    items = [(1, "red fox"), (1, "red fox"), (2, "été"), (3, None), (4, "..."), (None, "Den 12 unheard"), (6, "red")]
    asked = spark.createDataFrame(items, "item_id bigint, text string").withColumn("row", F.lit("x"))
    want = Counter(brute.ranked([r[:2] for r in DOCS], items, 3))
    assert result(search.rank_documents(docs, asked, 3), "item_id", "rank", "doc_id", "score") == want
    monkeypatch.setattr(search, "BLOCK_ITEMS", 2)  # several passes, and documents that store all their terms
    monkeypatch.setattr(search, "FILTER_TERMS", 1)
    assert result(search.rank_documents(docs, asked, 3), "item_id", "rank", "doc_id", "score") == want
    assert search.rank_documents(docs.limit(0), asked).count() == 0
    assert search.rank_documents(docs, asked.limit(0)).count() == 0


def test_search_thins_bundles_without_changing_ranks(spark):
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.4)) % 500}" for _ in range(60_000)]
    rows = [(i, " ".join(words[i * 12 : i * 12 + 12])) for i in range(5000)]
    items = [(i, " ".join(draw.sample(words, 20))) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)  # more than one shard
    got = search.rank_documents(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert result(got, "item_id", "rank", "doc_id", "score") == Counter(brute.ranked(rows, items))


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_in_blocks_of_any_height(spark, docs, levels):
    many = docs.select("doc_id", "source", "text").union(spark.range(70).select("id", F.lit("c"), F.lit("t")))
    many = many.union(spark.range(15).select("id", F.concat(F.lit("s"), "id"), F.lit("t")))
    leaves = many.select("doc_id", "source", manifest.leaf_hash([F.col("doc_id"), F.col("text")]).alias("leaf")).withColumn(
        "found", F.when(F.col("doc_id") % 5 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    rows = [tuple(r) for r in leaves.collect()]
    got = manifest.build_manifest(leaves.withColumn("tree", F.lit("x")), "doc_id", "source", "leaf", "found", levels)
    assert Counter(tuple(r) for r in got.collect()) == Counter(brute.manifest(rows))


def test_manifest_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, source string, leaf string, found string")
    assert manifest.build_manifest(none, "doc_id", "source", "leaf", "found").count() == 0


def test_token_counts_of_odd_texts(spark, docs, byte_level):
    draw, whole = random.Random(5), Tokenizer.from_file(byte_level)
    signs = "ab'sdtrellvm 12  \n\t é中½²Ⅷ!?.,<|🙂́\x85\x1c​　\U00016ebb"
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(5000)]
    texts += [t + "  <|endoftext|> 's" for t in texts[:50]] + ["x" * 300_000, ("word, " * 200_000) + "  ", "\n" * 70_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = dict(result(token_counts.count_tokens(rows, byte_level), "doc_id", "n_tokens"))
    assert set(got) == {(i, len(whole.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    ids = Counter(r.doc_id for r in token_counts.count_tokens(docs, byte_level).collect())
    assert ids == Counter(i for i, *_ in DOCS)
    assert token_counts.count_tokens(docs.limit(0), byte_level).count() == 0
