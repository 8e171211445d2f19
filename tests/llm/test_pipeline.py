"""Stages from documents to training sequences, on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ENGLISH = "the and of to a in that it was his with for as had you not be on at by which have or from this him but all she they were".split()
FRENCH = "les des une dans que qui pour est pas sur avec plus par mais tout nous vous leur cette être sont même aussi fait comme entre".split()


def test_a_wrong_language_label_is_corrected(spark):
    draw = random.Random(3)
    text = lambda words: " ".join(draw.choices(words, k=80))
    rows = [(i, text(ENGLISH), "en") for i in range(20)] + [(i, text(FRENCH), "fr") for i in range(20, 40)]
    rows += [(40, text(FRENCH), "en"), (41, "der Hund und die Katze", "de"), (42, "12 34", "de")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_languages(spark, docs, "").collect()}
    # The only German text has no other to be judged by and keeps its label.
    assert got == {i: "en" if i < 20 else "fr" for i in range(41)} | {41: "de"}


# Texts made up for these tests; the credentials are not real.
FOX = "the quick brown fox jumps over the lazy dog and runs away from the farm before the sun is up again today"
ROWS = [(1, FOX, "en", "a"), (2, FOX, "en", "b"), (2, FOX, "en", "b"), (3, None, "en", "a"), (4, "½ ² Ⅷ 12", None, None), (5, "", "en", "a"),
        (6, "password = hunter22x and the rest of the text is about a dog on the farm", "en", "a"),
        (7, "le chien et le chat sont dans la maison avec les enfants et ils dorment", "fr", None)]
CLASHES = ("live", "language", "_key", "_copies", "_copy", "n", "kept", "copies", "spans", "id", "doc", "length")


@pytest.fixture(scope="module")
def rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string")
    return docs.withColumns({c: F.lit("x") for c in CLASHES})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns_of_any_name(spark, rows, name, stage):
    got = stage(spark, rows, "")
    assert got.columns == rows.columns and got.where(" or ".join(f"{c} <> 'x'" for c in CLASHES)).isEmpty()
    assert stage(spark, rows.limit(0), "").count() == 0
    texts = sorted((r.doc_id, r.text) for r in got.collect() if r.text)
    if name == "language":
        assert {i for i, _ in texts} == {1, 2, 6, 7}
    elif name == "near_duplicates":
        assert [i for i, _ in texts] == [1, 4, 6, 7]
    elif name == "secrets":
        assert len(texts) == 6 and "hunter22x" not in texts[4][1] and texts[4][1].startswith("[SECRET]")


def test_last_stage_packs_every_row(spark, rows):
    got = corpus_pipeline.packed(spark, rows, "")
    assert got.where("piece = 0").count() == len(ROWS)
