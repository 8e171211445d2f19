"""Quality rules for documents, compiled from a table of thresholds.

All measures and rules are column expressions, so a corpus is judged in one pass of plain
projections.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A measure, over another one or alone, must lie between two bounds (either may be None).

    Texts of fewer than ``from_words`` words are exempt.
    """

    name: str
    measure: str
    per: str | None
    least: float | None
    most: float | None
    from_words: int = 0


RULES = (
    Rule("word_length", "word_chars", "n_words", 2, 15),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, None, 50),
    Rule("echoed_words", "n_echoed_words", "n_words", None, 0.3),
)

# Frequent function words by language.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "are", "with", "as", "be", "this"),
    "fr": ("le", "la", "les", "de", "des", "et", "un", "une", "du", "est", "que", "qui", "dans", "pour", "pas", "par"),
    "de": ("der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "sich", "auf", "dem"),
    "es": ("el", "los", "las", "y", "en", "por", "con", "una", "su", "del", "se", "no", "es", "al", "lo"),
}

# UTF-8 bytes per character above which a text is in a script that none of these languages use.
_OTHER_SCRIPT = 1.5

_SPACE = r"[\x09-\x0D\x20]+"


def measured(docs: DataFrame, text: str = "text", lang: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``measures`` of long counts over the whole text.

    ``n_words`` (runs of characters other than space and the controls 9 to 13),
    ``word_chars``, ``n_symbols`` (``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_stop_words``,
    ``n_echoed_words`` (equal to the word before), and
    ``n_repeat_words`` (words in runs of five that occur twice or more). A null text
    counts as empty. ``n_stop_words`` is null, which breaks no rule, for texts in other scripts
    than Latin and where the column ``lang`` names a language without stop words. An earlier column named ``measures`` is replaced; the names
    ``_words``, ``_lines``, ``_runs`` and ``_ranked`` are taken.
    """
    clean = F.coalesce(F.col(text), F.lit(""))
    # Each step reads the arrays of the step before it several times, so they stay columns.
    rows = docs.withColumns({
        "_words": F.array_remove(F.split(clean, _SPACE), ""),
        "_lines": F.filter(F.split(clean, "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]")),
    })
    run = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(5)])
    runs = F.when(F.size("_words") >= 5, F.transform(F.sequence(F.lit(0), F.size("_words") - 5), run))
    rows = rows.withColumn("_runs", F.coalesce(runs, F.array().cast("array<bigint>")))
    # Texts without any repeated run, which are most, skip the sort.
    again = F.size(F.array_distinct("_runs")) < F.size("_runs")
    ranked = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_ranked", F.when(again, ranked))
    same = lambda r, k: (F.get("_ranked", k - 1)["h"] == r["h"]) | (F.get("_ranked", k + 1)["h"] == r["h"])
    places = F.sort_array(F.transform(F.filter("_ranked", lambda r, k: F.coalesce(same(r, k), F.lit(False))), lambda r: r["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(5), i - a["last"])).alias("n")), lambda a: a["n"],
    )
    listed = F.octet_length(clean) <= _OTHER_SCRIPT * F.length(clean)
    if lang:
        listed &= F.coalesce(F.col(lang).isin(*STOP_WORDS), F.lit(True))
    stop_words = {w for words in STOP_WORDS.values() for w in words}
    n_stop_words = F.size(F.filter("_words", lambda w: F.lower(w).isin(*sorted(stop_words))))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(clean, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_stop_words": F.when(listed, n_stop_words),
        "n_echoed_words": F.size(F.filter("_words", lambda w, i: (i > 0) & (w == F.get("_words", i - 1)))),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    measures = F.struct(*[c.cast("bigint").alias(name) for name, c in counts.items()])
    return rows.withColumn("measures", measures).drop("_words", "_lines", "_runs", "_ranked")


def broken_rules(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a document breaks, in the order of the table.

    A ratio over zero breaks no rule.
    """
    def broken(rule: Rule) -> Column:
        value = measures[rule.measure].cast("double")
        if rule.per:
            value = F.try_divide(value, measures[rule.per])
        low = F.lit(False) if rule.least is None else value < rule.least
        high = F.lit(False) if rule.most is None else value > rule.most
        return F.when((low | high) & (measures["n_words"] >= rule.from_words), F.lit(rule.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))
