"""Personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form.  A word can reveal such an entity although it isn't one itself: a name that
only ever stands beside one phone number does.  How much a term reveals is taken
from the corpus, as the pointwise mutual information between term and entity over
the information content of the entity: 1 if the term occurs only with the entity,
0 if it is independent of it.  Terms above one threshold are generalised, terms
above a higher one are removed.

Everything is made of Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import materialize

# Possessive quantifiers keep the matcher from backtracking through long runs,
# and the start conditions from trying every suffix of one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text without this can't hold a match.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TAGS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "generalised": "<TERM>", "removed": ""}
TERM = r"[\p{L}\p{N}]++"
BETWEEN_TERMS = r"[^\p{L}\p{N}]++"
SPAN = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, valid=lambda value: F.lit(True)) -> Column:
    """Leftmost matches that are valid, with start and end in code points.

    The texts between the matches tell where each of them starts.
    """
    between = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    found = F.zip_with(between, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def place(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.length(item["value"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value")))
        kept = F.when(item["value"].isNotNull() & valid(item["value"]), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), kept.alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(found, empty, place, lambda state: state["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    doubled = F.transform(F.regexp_extract_all(F.reverse(digits(value)), F.lit("[0-9]"), F.lit(0)), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$"),
    "card": lambda value: F.when(F.length(digits(value)).between(16, 19), passes_luhn(value)).otherwise(False),
    "phone": lambda value: F.length(digits(value)).between(8, 15),
}


def personal_data(text: Column) -> Column:
    """Spans of each kind in order of kind and start, as kind, start, end and value."""

    def of(kind: str) -> Column:
        spans = F.when(text.contains(HINTS[kind]), matches(text, PATTERNS[kind], VALID[kind])).otherwise(F.array().cast(SPAN))
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))

    return F.concat(*map(of, PATTERNS))


def entity(span: Column) -> Column:
    """What a span names, however it is written."""
    return F.when(span["kind"].isin("card", "phone"), digits(span["value"])).otherwise(F.lower(span["value"]))


def places(text: Column, base: Column, revealed: Column) -> Column:
    """Every place of the ``revealed`` terms (arrays of term and kind) that isn't within the personal data ``base``."""

    def kind(term: Column) -> Column:
        return F.filter(revealed, lambda r: r["term"] == F.lower(term["value"]))[0]["kind"]

    found = matches(text, TERM, lambda value: F.array_contains(revealed["term"], F.lower(value)))
    bare = F.filter(found, lambda t: ~F.exists(base, lambda b: (b["start"] <= t["start"]) & (t["end"] <= b["end"])))
    return F.array_sort(F.transform(bare, lambda t: F.struct(kind(t).alias("kind"), t["start"].alias("start"), t["end"].alias("end"))))


def revealing_terms(based: DataFrame, least_texts: int, generalise: float, remove: float) -> DataFrame:
    """``text_key`` and ``revealed``, an array of term and kind, of the texts that hold terms revealing one of their entities."""
    terms = F.concat_ws(" ", F.array_distinct(F.transform(F.split("text", BETWEEN_TERMS), F.lower)))
    entities = F.array_distinct(F.transform("base", entity))
    texts = based.select("text_key", terms.alias("terms"), entities.alias("entities")).groupBy("text_key").agg(F.first("terms").alias("terms"), F.first("entities").alias("entities"))
    texts = materialize(texts, "distinct-texts")
    many = texts.count()
    each_term = F.explode(F.array_remove(F.split("terms", " "), "")).alias("term")
    used = texts.select(each_term).groupBy("term").agg(F.count("*").alias("term_texts")).where(F.col("term_texts") >= least_texts)

    # Entities in fewer texts can't form a pair.  Those that stand in the same texts
    # have the same figures for every term, so they are counted as one group.
    seen = texts.select("text_key", F.explode("entities").alias("entity"))
    same_texts = F.concat_ws(" ", F.count("*"), F.bit_xor(F.xxhash64("text_key")), F.bit_xor(F.xxhash64("text_key", F.lit(1))))
    shared = seen.groupBy("entity").agg(F.count("*").alias("entity_texts"), same_texts.alias("group")).where(F.col("entity_texts").between(least_texts, many - 1))
    holders = materialize(seen.join(shared, "entity").select("text_key", "group", "entity_texts").distinct(), "entity-groups")
    beside = holders.join(texts.select("text_key", "terms"), "text_key").select("text_key", "group", "entity_texts", each_term)
    pairs = beside.groupBy("group", "entity_texts", "term").agg(F.count("*").alias("together")).where(F.col("together") >= least_texts)

    information = F.log(many / F.col("entity_texts"))
    common = F.log(F.col("together") * many / (F.col("entity_texts") * F.col("term_texts")))
    disclosure = pairs.join(used, "term").select("group", "term", (common / information).alias("disclosure"))
    revealing = materialize(disclosure.where(F.col("disclosure") >= generalise), "revealing-terms")
    kind = F.when(F.max("disclosure") >= remove, "removed").otherwise("generalised")
    marked = beside.join(revealing, ["group", "term"]).groupBy("text_key", "term").agg(kind.alias("kind"))
    return marked.groupBy("text_key").agg(F.collect_list(F.struct("term", "kind")).alias("revealed"))


def find_personal_data(docs: DataFrame, *, least_texts: int = 3, generalise: float = 0.5, remove: float = 0.9) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with ``base`` and ``spans``.

    ``base`` holds the personal data and ``spans`` also the revealing terms, both as
    arrays of kind, start and end (code points, end exclusive), in order of kind
    and start.  A null text counts as empty.

    A term stands with an entity if one text holds both, however far apart, and is
    listed wherever it occurs in the texts with that entity.  Pairs need
    ``least_texts`` different texts, since a pair seen once or twice says nothing;
    copies of a text count once.  ``generalise`` and ``remove`` are the disclosure
    thresholds.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.md5(text.cast("binary")).alias("text_key"))
    based = rows.select("row", "text_key", "text", personal_data(F.col("text")).alias("base"))
    revealed = materialize(revealing_terms(based, least_texts, generalise, remove), "revealed-texts")

    bare = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    joined = based.withColumn("base", bare).join(revealed, "text_key", "left")
    found = F.when(F.col("revealed").isNotNull(), places(F.col("text"), F.col("base"), F.col("revealed"))).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>"))
    return joined.select("row", "base", F.concat("base", found).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its tag; a span that starts inside an earlier one is left out."""
    tags = F.create_map(*(F.lit(x) for pair in TAGS.items() for x in pair))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def put(state: Column, span: Column) -> Column:
        part = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), tags[span["kind"]])
        free = span["start"] >= state["at"]
        return F.struct(F.when(free, -span["back"]).otherwise(state["at"]).alias("at"), F.when(free, F.concat(state["parts"], F.array(part))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(ordered, start, put, lambda state: F.concat(F.concat_ws("", state["parts"]), F.substring(text, state["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with personal data and revealing terms replaced in ``text``; a null text stays null."""
    found = find_personal_data(docs, **thresholds)
    text = F.when(F.size("spans") > 0, redact(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return found.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data and revealing terms of every document: counts by kind, all spans and a digest."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(number, PATTERNS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
