"""Personal data against Python's regular expressions; revealing terms on a small corpus.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerloom.llm.privacy import find_personal_data, sanitise

SCHEMA = "doc_id long, text string, base string, text_key string"


def luhn(digits):
    return sum(int(d) * (1 + i % 2) - 9 * (int(d) * (1 + i % 2) > 9) for i, d in enumerate(reversed(digits))) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(re.sub(r"\D", "", v)) <= 19 and luhn(re.sub(r"\D", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub(r"\D", "", v)) <= 15),
}


def expected(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in PLAIN.items() for m in re.finditer(pattern, text or "") if valid(m.group())]


def test_base_spans_match_plain_expressions(spark):
    random.seed(11)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (286) 555-5136", "+12", "10.0.0.1", "1.2.3.4.5.6.7.8", "0000255.1.1.01", "256.1.1.1", "a.b@c-d.example.com", "x@a.bc_d@e.fg", "@a.b", "é👩‍🚀", "\n", " ", "1", ".", "-", "+", "@", "word", "9999999999999999999999"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 14))) for _ in range(800)]
    texts += [None, "", "7" * 50_000, "a" * 50_000, "1 " * 30_000, ".1" * 4_000, "x@y" + ".z" * 20_000, "+1" + " " * 50_000, " ".join(parts) * 300]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).select("row.doc_id", "base").collect()
    assert {r["doc_id"]: [tuple(s) for s in r["base"]] for r in found} == {i: expected(t) for i, t, _, _ in rows}


def test_terms_that_reveal_an_entity_are_found(spark):
    fill = [f"filler{i} the of and text {i}" for i in range(60)]
    calls = [f"note {i} the Marlowe at +44 20 5550 1234 of" for i in range(6)]
    once = ["the Quimby at +44 20 5550 9999 of"]
    rows = [(i, t, None, None) for i, t in enumerate(fill + calls + once + calls[:2] + [None])]
    cleaned = {r["doc_id"]: r["text"] for r in sanitise(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "text").collect()}
    assert cleaned[60].startswith("note") is False and "Marlowe" not in cleaned[60] and "<PHONE> of" in cleaned[60] and " the " in cleaned[60]
    assert cleaned[66] == "the Quimby at <PHONE> of" and cleaned[0] == fill[0] and cleaned[69] is None
    assert cleaned[67] == cleaned[60]


def test_copies_of_a_text_count_once(spark):
    fill = [f"filler{i} the of and text" for i in range(500)]
    calls = [f"Marlowe{' of' * i} +44 20 5550 1234 the" for i in range(3)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(fill + calls + calls[:1] * 400)], SCHEMA)
    cleaned = [r["text"] for r in sanitise(docs).select("text").collect()]
    assert len(cleaned) == 903 and not [t for t in cleaned if "Marlowe" in t]


def test_terms_are_found_anywhere_in_the_text(spark):
    fill = [f"filler{i} the of and text" for i in range(500)]
    far = " the of and text" * 40
    calls = [f"Marlowe{far}{' of' * i} +44 20 5550 1234{far} Marlowe, the" for i in range(4)]
    other = ["the Marlowe of text"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(fill + calls + other)], SCHEMA)
    cleaned = {r["doc_id"]: r["text"] for r in sanitise(docs).select("doc_id", "text").collect()}
    assert [cleaned[500 + i] for i in range(4)] == [f"{far}{' of' * i} <PHONE>{far} , the" for i in range(4)]
    assert cleaned[504] == other[0]


def test_no_python_runs_and_an_empty_table_works(spark):
    docs = spark.createDataFrame([], SCHEMA)
    cleaned = sanitise(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == 0
    plan = find_personal_data(spark.range(3).select(F.col("id").alias("doc_id"), F.lit("a@b.cd").alias("text")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
