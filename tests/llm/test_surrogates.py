"""Counterparts of personal data. All names and numbers here are made up for these tests."""

from __future__ import annotations

from tabletrail.llm import pii


def replaced(spark, texts: list[str]) -> list[str]:
    """The texts with personal data replaced, in the given order."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in sorted(pii.replace_personal_data(docs, "key").collect(), key=lambda r: r.doc_id)]


def test_short_and_foreign_names_find_a_free_counterpart(spark):
    names = ["An", "En", "In", "On", "Un", "Παπας", "Øy", "Ђђ", "Հայկ"]
    got = [t.removeprefix("Dr ") for t in replaced(spark, [f"Dr {n}" for n in names])]
    assert len(set(got)) == len(names) and not set(got) & set(names)
    assert [g[-1] for g in got] == [n[-1] for n in names]


def test_two_word_names_stay_apart(spark):
    parts = ["Li", "Wu", "Xu", "Yu", "Hu", "Lu", "Ma", "Ng", "Bo", "Do", "Ho", "Ko"]
    names = [f"{a} {b}" for a in parts for b in parts]
    got = [t.removeprefix("Mr ") for t in replaced(spark, [f"Mr {n}" for n in names])]
    assert len(set(got)) == len(names) and not set(got) & set(names)


def test_layouts_of_one_entity_share_a_counterpart(spark):
    got = replaced(spark, ["+1 (555) 123-4567", "+1-555-123-4567", "4000 1234 5678 9010", "4000123456789010",
                           "Jo.Doe@corp.example.com", "jo.doe@corp.example.com"])
    digits = ["".join(c for c in t if c.isdigit()) for t in got[:4]]
    assert digits[0] == digits[1] != "15551234567" and digits[0][0] == "1" and digits[2] == digits[3] != "4000123456789010"
    assert got[0][:4] + got[0][7:9] + got[0][12] == "+1 () -" and got[4] != got[5] == got[4].lower()


PHONES = [
    "555 123 4567", "(555) 123-4567", "555-123-4567", "+1 555 123 4567", "+1 (555) 123-4567", "+15551234567",
    "06 12 34 56 78", "06.12.34.56.78", "0612345678", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "0033 6 12 34 56 78",
    "030 1234567", "030/1234567", "(030) 123 45 67", "0151 23456789", "+49 30 1234567", "+49 (0)30 1234567", "+49 151 23456789",
    "612 34 56 78", "612 345 678", "91 123 45 67", "+34 612 34 56 78", "+34 612 345 678", "+34 91 123 45 67",
    "020 7946 0958", "07911 123456", "+44 20 7946 0958", "+44 (0)20 7946 0958", "06 12 34 56 78",
]
OTHER_NUMBERS = ["01.02.2024 12:30", "2024-05-12 10:30:00", "800 000 000", "1 234 567", "3.14159265", "ISBN 0306406152", "1999-2004", "123456789"]


def test_phone_numbers_of_every_grouping_are_replaced_whole(spark):
    got = replaced(spark, [f"a {n} 12 b" for n in PHONES] + [f"a {n} b" for n in OTHER_NUMBERS])
    shape = lambda t: "".join("9" if c.isdigit() else c for c in t)
    for number, text in zip(PHONES, got):
        assert shape(text) == shape(f"a {number} 12 b") and text.endswith(" 12 b") and number not in text, (number, text)
    assert got[len(PHONES):] == [f"a {n} b" for n in OTHER_NUMBERS]


def test_postal_codes_do_not_hide_phone_numbers(spark):
    got = replaced(spark, ["MA 02139 617-555-1234", "06000 04 93 12 34 56"])
    assert got[0].startswith("MA 02139 ") and "1234" not in got[0]
    assert got[1].startswith("06000 0") and "12 34 56" not in got[1]


def test_a_person_stays_the_same_person(spark):
    first, second, third = replaced(spark, [
        "Dr Anna Schmidt came. Dr Schmidt left. Anna slept. Berlin slept. SCHMIDT!", "Frau Ingrid Schmidt und Herr Paul Weiß", "Anna and Paul",
    ])
    words = first.replace(".", "").replace("!", "").split()
    name, surname = words[1], words[2]
    assert words == ["Dr", name, surname, "came", "Dr", surname, "left", name, "slept", "Berlin", "slept", surname.upper()]
    assert name[-1] == "a" and surname[-1] == "t" and not {name, surname} & {"Anna", "Schmidt"}
    assert second.split()[2] == surname and second.split()[1][-1] == "a" and second.split()[5] != "Paul"
    assert third == "Anna and Paul"  # nobody is named here


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 1_000_000 + " 1", "x@" + "ab." * 100_000 + "com", "Mr " + "A" + "b" * 500_000, "Ab" * 300_000 + " Dr Bo", "1 " * 300_000, "a.b" * 300_000 + "@"]
    got = replaced(spark, texts)
    assert got[0] == texts[0] and got[4:] == texts[4:] and all(g != t for g, t in zip(got[1:4], texts[1:4]))


def test_kinds_are_found_in_order_with_and_without_mail(spark):
    numbers = "(030) 1234567, 10.1.2.3, DE12 3456 7890 1234 5678 90, 123-45-6789 and 4111 1111 1111 1111"
    kinds = ["phone", "ip", "iban", "ssn", "card"]
    texts = {numbers: kinds, f"jo@corp.example.com {numbers}": ["email", *kinds], f"Mr Bo {numbers}": ["name", *kinds],
             "Mr Bo": ["name"], "Mr bo": [], "Drum @ 12": [], "": [], None: []}
    docs = spark.createDataFrame([(t,) for t in texts] * 2, "text string")
    got = pii.replace_personal_data(docs.withColumn("was", docs.text), "key").collect()
    assert len(got) == 2 * len(texts) and all(r.entities == texts[r.was] for r in got)


def test_one_pattern_sorts_out_texts_without_personal_data(spark):
    docs = spark.createDataFrame([("plain",), ("call 030 1234567",)], "text string")
    plan = pii.replace_personal_data(docs, "key")._jdf.queryExecution().optimizedPlan().toString()
    (clean,) = [line for line in plan.splitlines() if "Filter" in line and "regexp_extract_all" in line]
    assert clean.count("RLIKE") == 1
