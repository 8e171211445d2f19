"""Play, alias and rating parsing against reference SQL and built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation

from tabletrail.operators import parsing


def test_play_line_rejects(spark):
    # Malformed lines made up for the test.
    lines = spark.createDataFrame(
        list(enumerate(["1 2 3", "1\t2\t4.5", " 1 2 3", "1  2 3", "1 2", "1 2 1.5e3", "1 2 NaN", "x 2 3", "1 2 3 extra", ""], 1)),
        "line_id bigint, line string",
    )
    obs = Observation("t")
    got = {r.line_id: r.plays for r in parsing.parse_play_counts(lines, observation=obs).collect()}
    assert got == {1: 3.0, 2: 4.5, 6: 1500.0, 9: 3.0}
    assert obs.get == {"lines_read": 10, "lines_rejected": 6}


def test_alias_blank_dropped(spark):
    # Malformed alias lines made up for the test.
    lines = spark.createDataFrame([(1, "\t5"), (2, "7\t8"), (3, "x\t8"), (4, "9")], "line_id bigint, line string")
    assert [(r.alias_id, r.canonical_id) for r in parsing.parse_aliases(lines).collect()] == [(7, 8)]


def test_rating_lines(spark):
    # Malformed rating lines made up for the test.
    lines = spark.createDataFrame(
        list(enumerate(["1::2::3::9", "1::2", "1::x2::3", "1::2::NaN", "1::2::4::5::extra", ""], 1)),
        "line_id bigint, line string",
    )
    got = [(r.line_id, r.user_id, r.movie_id, r.rating) for r in parsing.parse_ratings(lines).collect()]
    assert got == [(1, 1, 2, 3.0), (5, 1, 2, 4.0)]


from hypothesis import given, settings
from hypothesis import strategies as st

line_text = st.text(alphabet=st.sampled_from(list("0123456789 \t:-+.exN")), max_size=14)


@settings(max_examples=40, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=12))
def test_kept_plus_rejected_is_every_line(spark, texts):
    lines = spark.createDataFrame(list(enumerate(texts, 1)), "line_id bigint, line string")
    for parse in (parsing.parse_play_counts, parsing.parse_ratings):
        obs = Observation(f"p{id(texts)}{parse.__name__}")
        kept = parse(lines, observation=obs).count()
        counts = obs.get
        assert counts["lines_read"] == len(texts)
        assert kept + counts["lines_rejected"] == len(texts)


import math
import re


def _play_model(line: str):
    """The play-line rule written directly over a split (test-only model)."""
    parts = re.split(r"[ \t]", line)
    if len(parts) < 3:
        return None

    def as_int(t):
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        v = int(t)
        return v if -(2 ** 31) <= v < 2 ** 31 else None

    def as_number(t):
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
            return None
        v = float(t)
        return v if math.isfinite(v) else None

    u, a, p = as_int(parts[0]), as_int(parts[1]), as_number(parts[2])
    return None if u is None or a is None or p is None else (u, a, p)


play_text = st.lists(
    st.one_of(st.sampled_from(["1", "-2", "+3", "2147483648", "1.5", "1.5e3", "9e999", "x", "", "007"]),
              st.integers(-5, 5).map(str)),
    min_size=0, max_size=5,
).flatmap(lambda toks: st.tuples(st.just(toks), st.lists(st.sampled_from([" ", "\t"]), min_size=len(toks), max_size=len(toks))))


@settings(max_examples=60, deadline=None)
@given(st.lists(play_text, min_size=1, max_size=10))
def test_play_pattern_matches_split_rule(spark, samples):
    texts = ["".join(t + s for t, s in zip(toks, seps))[: -1 if toks else None] if toks else "" for toks, seps in samples]
    lines = spark.createDataFrame(list(enumerate(texts, 1)), "line_id bigint, line string")
    got = {r.line_id: (r.user_id, r.artist_id, r.plays) for r in parsing.parse_play_counts(lines).collect()}
    want = {i: m for i, m in ((i, _play_model(t)) for i, t in enumerate(texts, 1)) if m is not None}
    assert got == want


def _rating_model(line: str):
    """The rating-line rule written directly over a split at '::' (test-only model)."""
    parts = line.split("::")
    if len(parts) < 3:
        return None
    fields = _play_model(" ".join(parts[:3])) if all(" " not in p and "\t" not in p for p in parts[:3]) else None
    return fields


rating_text = st.lists(
    st.sampled_from(["1", "-2", "+3", "2147483648", "4.5", "5e0", "NaN", "x", "", ":", "9"]), min_size=0, max_size=5
)


@settings(max_examples=60, deadline=None)
@given(st.lists(rating_text, min_size=1, max_size=10))
def test_rating_pattern_matches_split_rule(spark, samples):
    texts = ["::".join(toks) for toks in samples]
    lines = spark.createDataFrame(list(enumerate(texts, 1)), "line_id bigint, line string")
    got = {r.line_id: (r.user_id, r.movie_id, r.rating) for r in parsing.parse_ratings(lines).collect()}
    want = {i: m for i, m in ((i, _rating_model(t)) for i, t in enumerate(texts, 1)) if m is not None}
    assert got == want
