"""Every corpus query over whole tables, held against plain Python versions.

``odd`` is a small copy of the tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabletrail.llm import quality, queries
from tests.conftest import data_root
from tests.llm import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request) -> str:
    return os.path.join(data_root(), request.param)


def table(base: str, name: str, *columns: str) -> list[tuple]:
    read = pq.read_table(f"{base}/{name}.parquet", columns=list(columns))
    return list(zip(*[read[c].to_pylist() for c in columns], strict=True))


def result(df, *columns: str) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_near_duplicate_documents(spark, base):
    got = result(queries.near_duplicate_documents(spark, base), "doc_id", "n_shingles", "component_id", "kept")
    assert got == Counter(brute.near_documents(table(base, "documents", "doc_id", "text"), 2, 80))


def test_linked_vectors(spark, base):
    got = result(queries.linked_vectors(spark, base), "vec_id", "n_links", "component_id", "kept")
    assert got == Counter(brute.near_vectors(table(base, "embeddings", "vec_id", "embedding"), 0.95))


def test_document_quality(spark, base):
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = queries.document_quality(spark, base).cache()
    assert result(got, *names) == Counter((i, *brute.quality(t)) for i, t in table(base, "documents", "doc_id", "text"))
    assert got.where("base_failed and kept").isEmpty() and not got.where("kept").isEmpty()


def test_document_secrets(spark, base):
    got = queries.document_secrets(spark, base).cache()
    want = Counter((i, *brute.secrets(t)) for i, t in table(base, "documents", "doc_id", "text"))
    assert result(got, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want
    assert got.where("n_assign > 0 and not contains(spans, 'assign:')").isEmpty()


def test_archived_pages(spark, base):
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert result(queries.archived_pages(spark, base), *names) == Counter(brute.pages(table(base, "pages", "page_id", "html")))


def test_mixed_sources(spark, base):
    got = queries.mixed_sources(spark, base).collect()
    rows = table(base, "documents", "doc_id", "source", "text")
    size = lambda t: len(brute.WORD.findall(t or ""))
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, size(t)) for i, _, t in rows)
    sizes: dict = defaultdict(int)
    for _, s, t in rows:
        sizes[s] += size(t)
    want = Counter(round(v, 3) for v in brute.targets(sizes).values())
    taken: dict = defaultdict(int)
    for r in got:
        taken[round(r.target, 3)] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert set(taken) == set(want)
    for target, n in want.items():
        assert taken[target] == pytest.approx(target * n, rel=0.02, abs=20 * n)
    again = queries.mixed_sources(spark, base)
    assert result(again, "doc_id", "taken") == Counter((r.doc_id, r.taken) for r in got)


def test_packed_documents(spark, base):
    got = queries.packed_documents(spark, base).collect()
    whole = Tokenizer.from_file(queries.tokenizer_file())
    want: Counter = Counter()
    for i, text in table(base, "documents", "doc_id", "text"):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            want[i, k, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences: dict = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.01 * sum(r.length for r in got) / 2048 + 1


def test_document_languages(spark, base):
    got = queries.document_languages(spark, base).collect()
    rows = table(base, "documents", "doc_id", "text", "lang")
    assert Counter((r.doc_id, r.held_out) for r in got) == Counter(
        (i, zlib.crc32(("" if i is None else str(i)).encode()) % 3 == 1) for i, *_ in rows
    )
    labels: dict = defaultdict(set)
    silent = set()
    for i, text, lang in rows:
        labels[i].add(lang)
        if not re.search(r"[^\W\d_]", text or ""):
            silent.add(i)
    held = [r for r in got if r.held_out and r.doc_id not in silent and None not in labels[r.doc_id]]
    assert sum(r.lang_pred in labels[r.doc_id] for r in held) > 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in got)


def test_documents_without_personal_data(spark, base):
    got = queries.documents_without_personal_data(spark, base).collect()
    rows = table(base, "documents", "doc_id", "text")
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    mail = re.compile(r"[\w.+-]+@mail\d\.example\.com|\(\d{3}\) 555-\d{4}|\b4\d{15}\b")
    before = {m for _, t in rows for m in mail.findall(t or "")}
    after = {m for r in got for m in mail.findall(r.text or "")}
    assert before and not before & after
    clean = Counter((i, t) for i, t in rows if t is None or not re.search("[0-9@]", t))
    assert not clean - Counter((r.doc_id, r.text) for r in got)


def test_stop_words_are_expected_of_listed_languages_only(spark):
    # Sentences made up for the test: Russian, Polish, and English without function words.
    russian = " ".join(f"{w} летом{i} рядом со старым домом" for i, w in enumerate(["Солнце", "Река", "Ветер"] * 5))
    polish = " ".join(f"{w}{i} stoi obok starego domu" for i, w in enumerate(["Drzewo", "Kot", "Rower"] * 5))
    rows = [(1, russian, None), (2, russian, "en"), (3, polish, "pl"), (4, polish, None), (5, polish, "en"), (6, None, None)]
    docs = quality.measured(spark.createDataFrame(rows, "id int, text string, lang string"), lang="lang")
    got = {r.id: r.broken for r in docs.select("id", quality.broken_rules(F.col("measures")).alias("broken")).collect()}
    assert got == {1: [], 2: [], 3: [], 4: ["stop_words"], 5: ["stop_words"], 6: []}
