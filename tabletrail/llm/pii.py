"""Replacing personal data by surrogates.

Each detected entity gets a made-up counterpart of the same kind and layout, derived from
the entity and a secret key. The same entity gets the same counterpart in every document,
and different entities get different ones, so references stay intact.

People are found by a title before their name. Each word of a name has a counterpart of its
own, and all other mentions of that word in the document are replaced too: "Dr Anna Schmidt"
and a later "Dr Schmidt" or "Anna" still belong together.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrail.llm.common import stored

# How phone numbers are grouped. Runs of digits need a leading zero or a country code, as any
# other number could look like them.
_PHONES = (
    # With a country code: North America, France, Spain, Britain, Germany, others.
    r"(?:\+1[\h.-]?|001[\h.-])(?:\(\d{3}\)|\d{3})[\h.-]?\d{3}[\h.-]?\d{4}",
    r"(?:\+|00)33[\h.-]?(?:\(0\)\h?)?[1-9](?:[\h.-]?\d){8}",
    r"(?:\+|00)34[\h.-]?(?:\(\d{2}\)|\d{2})(?:[\h.-]?\d){7}",
    r"(?:\+|00)44[\h.-]?(?:\(0\)\h?)?(?:\(\d{2,4}\)|\d{2})(?:[\h.-]?\d){6,8}",
    r"(?:\+|00)49[\h./-]?(?:\(0\)\h?)?(?:\(0?\d{2,4}\)|\d{2,4})(?:\h?[/-]\h?|[\h.])?\d(?:[\h.-]?\d){4,7}",
    r"\+\d{1,3}(?=(?:[\h.()-]{0,2}\d){6})(?:[\h.-]?(?:\(\d{1,4}\)|\d{1,4})){3,5}",
    # North America.
    r"(?:\+\d{1,3}[\h.-]?)?(?:\(\d{2,4}\)[\h.-]?|\d{3}[.-])\d{3,4}[\h.-]?\d{4}",
    r"\d{3}\h\d{3}[\h.-]\d{4}",
    # France; the separators are alike, unlike those of a date and a time.
    r"0[1-9](?:(?:\h\d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4})",
    # Spain, but no round millions.
    r"[6-9]\d{2}(?!\h000\h000)(?:(?:\h\d{2}){3}|(?:\.\d{2}){3}|(?:-\d{2}){3}|(?:\h\d{3}){2}|(?:-\d{3}){2})",
    r"(?:\([89]\d\)|[89]\d)\h\d{3}\h\d{2}\h\d{2}",
    # British mobiles.
    r"07\d{3}\h\d{3}\h?\d{3}",
    # Germany and Britain, but no postal code before a phone number.
    r"(?!\d{5}\h(?:0|\d{3}[\h.-]\d{3}[\h.-]\d{4}))"
    r"(?:\(0[1-9]\d{1,3}\)\h?|0[1-9]\d{1,3}(?:\h?[/-]\h?|\h))\d(?:[\h-]?\d){4,7}",
    # Without groups; book numbers can look the same.
    r"(?<!ISBN(?:-10)?:?\h?)0[1-9]\d{8,9}|01[5-7]\d{9}",
)

# Kinds in the order in which they are tried at a position, and how each looks. Searches start
# at the beginning of a run of letters only and don't go back into it, so long runs cost no more.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+){0,30}\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"(?<![\d+])(?:{'|'.join(_PHONES)})(?!\d)",
}
# Most characters can't begin a number, so one look at the first spares trying every kind there.
_DIGITS_FIRST = "|".join(f"(?:{PATTERNS[kind]})" for kind in ("ip", "card", "ssn", "phone"))
_NUMBER = rf"(?=[\d+(])(?:{_DIGITS_FIRST})|(?:{PATTERNS['iban']})"
_ANY = rf"(?:{PATTERNS['email']})|{_NUMBER}"
# A capitalised word, which is a name where a title says so.
_WORD = r"(?<!\p{L})\p{Lu}\p{L}++"
_WOMEN = ("Ms", "Mrs", "Frau", "Señora", "Madame", "Г-жа")
_TITLES = (*_WOMEN, "Mr", "Dr", "Herr", "Señor", "Monsieur", "Г-н")
_TITLED = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_TITLES)})\.? \p{{Lu}}\p{{L}}++(?: \p{{Lu}}\p{{L}}++)?"

# A character is replaced by one of its own class, which keeps script, case and sound.
_CLASSES = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
    "àâäáåæéèêëíîïóôöøúùûü", "ÀÂÄÁÅÆÉÈÊËÍÎÏÓÔÖØÚÙÛÜ", "çčćđłñńřšśžźż", "ÇČĆĐŁÑŃŘŠŚŽŹŻ",
    "αεηιουωάέήίόύώ", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
# Names are made of syllables: what the 16 digits of a hash become as consonants and as vowels.
_SYLLABLES = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрстфхш", "аеиоуаеиоуаеиоуа"), r"\p{IsGreek}": ("βγδζθκλμνπρστφχψ", "αειουαειουαειουα"),
    "": ("bdfgklmnprstvwzh", "aeiouaeiouaeioua"),
}

# Characters that a number may be written with or without.
_LAYOUT = r"[^\p{L}\p{N}+]"
# A phone number's country code and the zero before an area code.
_DIALLED_FIRST = r"^(?:(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))?0?"

# What the 16 digits of a hash become when a mail address is made longer.
_ADDED = "aeioulmnrstdbkvg"
# Numbers keep their length, and addresses of networks their form, for this many attempts.
_SAME_LENGTH = 8


def _kind(entity: Column) -> Column:
    kind = F.when(entity.rlike(r"^\p{Lu}\p{L}+$"), F.lit("name"))
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike(rf"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def _plain(kind: Column, entity: Column) -> Column:
    """What tells entities apart: numbers without layout, mail addresses in lower case, names with one capital."""
    plain = F.regexp_replace(entity, _LAYOUT, "")
    name = F.concat(F.substring(entity, 1, 1), F.lower(F.substr(entity, F.lit(2))))
    return F.when(kind == "email", F.lower(entity)).when(kind == "name", name).when(kind == "ip", entity).otherwise(plain)


def _name(plain: Column, woman: Column, attempt: Column, digest: Column) -> Column:
    """A name of syllables in the script of ``plain``, longer with every attempt.

    It keeps the last letter, which often shows gender, and a woman's first name ends in a
    vowel in any case.
    """
    consonants, vowels = (F.lit(letters) for letters in _SYLLABLES[""])
    for script in filter(None, _SYLLABLES):
        here = plain.rlike(script)
        consonants, vowels = (F.when(here, x).otherwise(y) for x, y in zip(_SYLLABLES[script], (consonants, vowels)))
    letter = lambda letters, i: F.substr(letters, F.conv(F.substr(digest, i, F.lit(1)), 16, 10).cast("int") + 1, F.lit(1))
    syllables = F.transform(F.sequence(F.lit(1), attempt + 2), lambda i: F.concat(letter(consonants, 2 * i), letter(vowels, 2 * i + 1)))
    last = F.right(plain, F.lit(1))
    open_end = F.contains(vowels, last)
    end = F.when(open_end, F.concat(letter(consonants, F.lit(1)), last)).when(woman, F.concat(last, F.substr(vowels, F.lit(1), F.lit(1)))).otherwise(last)
    made = F.concat(F.array_join(syllables, ""), end)
    return F.concat(F.upper(F.substring(made, 1, 1)), F.substr(made, F.lit(2)))


def _added(kind: Column, attempt: Column, digest: Column) -> Column:
    """What makes a counterpart longer, so that there is a free one however many are taken.

    Mail addresses grow by a letter with every attempt, numbers by a digit once
    ``_SAME_LENGTH`` attempts failed.
    """
    mail = kind == "email"
    added = F.when(mail, F.translate(digest, "0123456789abcdef", _ADDED)).otherwise(F.translate(digest, "abcdef", "012345"))
    return F.substr(added, F.lit(1), F.when(mail, attempt).otherwise(F.greatest(attempt - _SAME_LENGTH + 1, F.lit(0))))


def _digest(key: str) -> Column:
    """What decides a counterpart: a keyed hash of kind, plain entity and attempt."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "plain", F.col("attempt").cast("string")), 512)


def surrogate(kind: Column, plain: Column, woman: Column, attempt: Column, digest: Column, key: str) -> Column:
    """The plain counterpart of a plain entity; ``attempt`` picks another one after a collision.

    Every letter or digit moves within its class by an amount that the key, the entity and
    its place decide. A phone number's country code and leading zero and a card's first digit
    stay. Names are made anew from syllables, ending as ``woman`` says. Addresses of networks get
    four new bytes, or one of the many addresses reserved for examples if those are taken,
    and mail goes to the reserved domain ``example``. Later attempts also add characters.
    """
    byte = lambda i: F.conv(F.substr(digest, F.pmod(i, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
    source = F.when(kind == "email", F.substring_index(plain, "@", 1)).otherwise(plain)
    held = F.when(kind == "phone", F.length(F.regexp_extract(source, _DIALLED_FIRST, 0))).when(
        kind == "card", F.lit(1)).when(kind == "iban", F.lit(2)).otherwise(F.lit(0))

    def moved(char: Column, i: Column) -> Column:
        pick = lambda letters, at: F.substr(F.lit(letters), F.pmod(at + byte(i), F.lit(len(letters))) + 1, F.lit(1))
        out = char
        for letters in _CLASSES:
            at = F.instr(F.lit(letters), char)
            out = F.when(at > 0, pick(letters, at - 1)).otherwise(out)
        return F.when(i < held, char).otherwise(out)

    text = F.array_join(F.transform(F.split(source, ""), moved), "")
    text = F.concat(text, _added(kind, attempt, F.reverse(digest)))  # its start already moves the first letters
    network = F.concat_ws(".", F.pmod(byte(F.lit(0)), F.lit(223)) + 1, *[byte(F.lit(i)) for i in (1, 2, 3)])
    example = F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, i, 4) for i in range(1, 25, 4)])
    network = F.when(attempt < _SAME_LENGTH, network).otherwise(example)
    host = F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), F.substring_index(plain, "@", -1)), 256), 1, 8)
    name = _name(plain, woman, attempt, digest)
    return F.when(kind == "ip", network).when(kind == "name", name).when(kind == "email", F.concat(text, F.lit("@mail-"), host, F.lit(".example"))).otherwise(text)


def _laid_out(kind: Column, entity: Column, made: Column) -> Column:
    """A plain counterpart with the separators and capitals of the entity as it is written."""
    local = F.substring_index(entity, "@", 1)
    new = lambda i: F.substr(made, i + 1, F.lit(1))
    capitals = F.transform(F.split(local, ""), lambda c, i: F.when(c == F.lower(c), new(i)).otherwise(F.upper(new(i))))
    mail = F.concat(F.array_join(capitals, ""), F.substr(made, F.length(local) + 1))
    before = lambda i: F.length(F.regexp_replace(F.substr(entity, F.lit(1), i), _LAYOUT, ""))
    digits = F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike(_LAYOUT), c).otherwise(new(before(i))))
    number = F.concat(F.array_join(digits, ""), F.substr(made, before(F.length(entity)) + 1))
    name = F.when(entity == F.upper(entity), F.upper(made)).otherwise(made)
    return F.when(kind == "email", mail).when(kind == "ip", made).when(kind == "name", name).otherwise(number)


def _counterparts(entities: DataFrame, key: str) -> DataFrame:
    """Distinct ``kind, plain`` with ``made``, the first counterpart that nobody else has.

    A counterpart must neither belong to two entities nor be a real entity of the corpus.
    The smallest entity keeps a contested one and the rest try again until all differ. Each
    attempt draws from more counterparts than the one before, so this ends.
    """
    known = entities.groupBy("kind", "plain").agg(F.coalesce(F.max("woman"), F.lit(False)).alias("woman"))
    known = stored(known.withColumn("attempt", F.lit(0)), "pii-entities")
    while True:
        parts = [F.col(c) for c in ("kind", "plain", "woman", "attempt", "digest")]
        named = known.withColumn("digest", _digest(key)).withColumn("made", surrogate(*parts, key))
        named = stored(named.drop("digest"), "pii-made")
        owners = named.groupBy("kind", "made").agg(F.min("plain").alias("owner"))
        real = known.select("kind", F.col("plain").alias("made"), F.lit(True).alias("real"))
        checked = named.join(owners, ["kind", "made"]).join(real, ["kind", "made"], "left")
        taken = (F.col("plain") != F.col("owner")) | F.col("real").isNotNull()
        checked = stored(checked.select("kind", "plain", "woman", "attempt", "made", taken.alias("taken")), "pii-checked")
        if checked.where("taken").isEmpty():
            return checked.select("kind", "plain", "made")
        known = checked.select("kind", "plain", "woman", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))


def _people(marked: DataFrame) -> DataFrame:
    """``_row, kind, plain`` of every word in a titled name, and whether it is a woman's first name."""
    titled = marked.select("_row", F.explode("_titled").alias("name"))
    words = F.slice(F.split("name", " "), 2, 2)
    each = titled.select("_row", F.regexp_replace("name", r"\.? .*", "").isin(*_WOMEN).alias("woman"), F.size(words).alias("n"), F.posexplode(words))
    plain = _plain(F.lit("name"), F.col("col")).alias("plain")
    first = F.max(F.col("woman") & (F.col("n") == 2) & (F.col("pos") == 0)).alias("woman")
    return each.groupBy("_row", F.lit("name").alias("kind"), plain).agg(first)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``entities``, the kinds found in order.

    Covers what ``PATTERNS`` lists and the names of people with a title. Texts without any,
    empty and null ones stay as they are, with an empty ``entities``. Repeated rows get equal
    texts. Earlier columns named ``entities`` are replaced; the names ``_found``, ``_titled``
    and ``_row`` are taken.
    """
    docs, none = docs.drop("entities"), F.array().cast("array<string>")
    # Plain tests for a title, an at sign and a digit spare most texts the long patterns.
    listed = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), 0)
    has = lambda part: F.contains(F.col(text), F.lit(part))
    rows = docs.withColumn("_titled", F.when(reduce(or_, map(has, _TITLES)), listed(_TITLED)).otherwise(none))
    # Where somebody is named, all capitalised words are looked at, to find later mentions.
    named = F.size("_titled") > 0
    found = F.when(named, listed(f"{_ANY}|{_WORD}")).when(has("@"), listed(_ANY)).when(F.col(text).rlike("[0-9]"), listed(_NUMBER))
    rows = rows.withColumn("_found", found.otherwise(none))
    clean = rows.where(F.size("_found") == 0).drop("_found", "_titled").withColumn("entities", none)
    marked = stored(rows.where(F.size("_found") > 0).withColumn("_row", F.monotonically_increasing_id()), "pii-marked")
    single = marked.select("_row", F.posexplode("_found").alias("at", "entity")).withColumn("kind", _kind(F.col("entity")))
    single = single.withColumn("plain", _plain(F.col("kind"), F.col("entity"))).join(_people(marked), ["_row", "kind", "plain"], "left")
    single = stored(single, "pii-single")
    entity = (F.col("kind") != "name") | F.col("woman").isNotNull()
    given = single.where(entity).join(_counterparts(single.where(entity), key), ["kind", "plain"])
    given = given.withColumn("made", _laid_out(F.col("kind"), F.col("entity"), F.col("made"))).select("_row", "at", "made", "kind")
    words = single.where(~entity).select("_row", "at", F.col("entity").alias("made"), F.lit(None).cast("string").alias("kind"))
    new = given.union(words).groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("at", "made", "kind"))).alias("new"))
    between = F.when(named, F.split(text, f"{_ANY}|{_WORD}")).otherwise(F.split(text, _ANY))
    pair = F.zip_with(between, F.col("new")["made"], lambda b, m: F.concat(b, F.coalesce(m, F.lit(""))))
    kinds = F.filter(F.col("new")["kind"], lambda k: k.isNotNull())
    replaced = marked.join(new, "_row").withColumns({text: F.array_join(pair, ""), "entities": kinds})
    return clean.unionByName(replaced.select(clean.columns))
