"""Nulls, empty and repeated rows, clashing column names and empty tables, on small made-up inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabletrail.llm import chat, groups, language, mixing, near_dedup, packing, pii, quality, secret_scan, vectors, warc
from tabletrail.llm.queries import tokenizer_file, word_count

# Texts made up for these tests; the credentials and the mail address are not real.
PROSE = "the cat sat on the mat and looked at the moon for a long time before it went to sleep"
ROWS = [
    (1, PROSE, "en", "a"), (1, PROSE, "en", "a"), (2, PROSE + " again", None, None), (3, None, "en", "b"),
    (4, "", None, "b"), (None, "password = hunter22 for jane@corp.example.com", None, None), (5, PROSE * 300, "en", "a"),
    (6, "12 34", None, "a"), (7, "\n \t", "en", None),
]
CLASHES = ("n_words", "measures", "spans", "kept", "copies", "language", "entities", "component_id", "id", "length")

OPERATORS = {
    "pack": lambda d: packing.pack_documents(d, tokenizer_file()).where("piece = 0"),
    "quality": quality.measured,
    "mix": lambda d: mixing.mix_sources(d, word_count(F.col("text"))),
    "surrogates": lambda d: pii.replace_personal_data(d, "key"),
    "language": lambda d: language.identify_languages(d, language.fit_dictionaries(d)),
    "near_duplicates": near_dedup.near_duplicates,
    "secrets": secret_scan.scan_secrets,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string")
    return rows.withColumns({c: F.lit("x") for c in CLASHES})


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(docs, name):
    got = OPERATORS[name](docs)
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in got.select("doc_id").collect())
    assert ids == sorted((i is None, i or 0) for i, *_ in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_groups_of_texts(docs):
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, None: None, 5: 5, 6: 6, 7: 7}


def test_vectors_that_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, []), (8, [1.0, 0.0, 0.0]), (9, [1e300, 1e299])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("n", F.lit("x"))
    got = sorted(tuple(r) for r in vectors.near_vectors(df).collect())
    assert got == [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), *[(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8)], (9, 3, 1, False)]
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_vectors_without_links_are_left_after_their_cosines(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(vectors, "per_group", lambda rows, work, schema: taken.append((rows, work)) or spark.createDataFrame([], schema))
    monkeypatch.setattr(vectors, "roots", lambda linked: pytest.fail("nothing is linked here"))
    circle = [(i, [math.cos(i * math.pi / 6), math.sin(i * math.pi / 6)]) for i in range(12)]
    vectors.near_vectors(spark.createDataFrame(circle, "vec_id int, embedding array<double>"))
    (rows, work), = taken
    met = list(groups._runs(iter(rows.sort(*groups.KEYS).toArrow().to_batches()), groups.KEYS))
    assert met and not any(work(group).num_rows for group in met)


def test_first_rows_of_connected_parts():
    linked = np.zeros((9, 9), bool)
    for a, b in [(1, 4), (4, 7), (2, 3), (8, 5), (6, 6)]:
        linked[a, b] = linked[b, a] = True
    assert groups.roots(linked).tolist() == [0, 1, 2, 2, 1, 5, 6, 1, 5]
    assert groups.roots(linked[:0, :0]).tolist() == []


def test_pages_that_quote_archives(spark, tmp_path):
    quoted = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nContent-Length: 99\r\n\r\ny" + "é" * 3000
    pages = [(1, "u", "plain"), (2, "u", quoted), (3, None, None), (4, "u\r\nv", "plain"), (5, "u", "end\r\n\r\n"), (6, "u", quoted + "z")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    warc.write_archives(df, str(tmp_path / "all"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # records lie across splits
        got = warc.read_archives(spark, str(tmp_path / "all")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    body = {int(r.headers.split("<urn:page:")[-1].split(">")[0]) if "revisit" not in r.headers else 4: r.block.split("\r\n\r\n", 1)[1] for r in got}
    assert body == {1: "plain", 2: quoted, 3: "", 4: "", 5: "end\r\n\r\n", 6: quoted + "z"}


def test_streamed_edited_and_regenerated_messages(spark):
    log = [(1, 1, "message", "q", "user", "helo"), (1, 2, "message", "a", "assistant", ""), (1, 3, "delta", None, None, "Hi "),
           (1, 4, "delta", None, None, "you"), (1, 5, "edit", "q", None, "hello"), (1, 6, "regenerate", "a", None, None),
           (1, 7, "delta", "a", None, "Hello <turn "), (1, 8, "delta", "a", None, "<\\/turn>"), (2, 0, "delta", None, None, "lost")]
    df = spark.createDataFrame(log, "c int, s int, kind string, m string, role string, text string")
    chats = chat.format_chats(chat.fold_events(df, "c", "s", "role", "text", F.col("kind"), F.col("m")))
    row = chats.select(
        chat.read_turns(chat.training_text(F.col("segments"))).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")
    ).collect()
    assert len(row) == 1 and [tuple(t) for t in row[0].turns] == [("user", "hello"), ("assistant", "Hello <turn <\\/turn>")]
    assert row[0].learned == "Hello <turn <\\/turn>"


def test_filter_on_language_classifies_each_text_once(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat"), (2, None)], "doc_id int, text string")
    found = language.identify_languages(docs, {"en": b"the cat and the dog", "fr": b"le chat et le chien"})
    kept = found.where("language.accepted").withColumn("lang", F.col("language.lang"))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.doc_id for r in kept.collect()] == [1]


def test_long_texts_full_of_credentials(spark):
    # Made-up keys: each "abc..." run is mixed, each token follows a name.
    text = " ".join(f"token={i:08d} aB3{i:021d}x" for i in range(30_000))
    kinds = secret_scan._compiled()
    spans = secret_scan.find_spans(text, kinds)
    assert sum(s["kind"] == "opaque" for s in spans) == sum(s["kind"] == "assign" for s in spans) == 30_000


def test_a_key_in_many_documents_of_one_owner_is_an_example(spark):
    docs = spark.range(150).select(F.col("id").alias("doc_id"), F.lit("password = hunter22x").alias("text"), F.lit("a").alias("source"))
    live = lambda d: {s.live for r in secret_scan.scan_secrets(d).collect() for s in r.spans}
    assert live(docs) == {False} and live(docs.limit(20)) == {True}


def test_numbers_are_no_letters():
    by_lang = language.compressors({"en": b"the cat", "fr": b"le chat"})
    assert {language.classify(t, by_lang) for t in ("½ ² ³", "Ⅷ", "12_", "", None)} == {("und", 0.0)}
