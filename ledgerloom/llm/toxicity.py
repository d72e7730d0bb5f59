"""Toxicity by a weighted lexicon, matched with Aho-Corasick over folded text.

Texts are folded first: accents, look-alike letters of other scripts and digits
that stand for letters all become plain letters.  The lexicon holds beginnings
of words and whole words with a weight each, and exception phrases inside which
a term doesn't count.  A text's score grows with the summed weight of its terms
and with their weight a word.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.labelled import fit_logistic, fold_of, labelled_sample, probability
from ledgerloom.sources.tables import materialize

#: Cyrillic and Greek letters, digits and signs, each before the Latin letter it passes for.
LOOKALIKES = dict(
    pair
    for pair in "аa вb еe кk мm нh оo рp сc тt уy хx іi ѕs јj ԁd ɡg αa βb εe ιi κk νv οo ρp τt υu χx 0o 1i 3e 4a 5s 7t 8b @a $s !i |l".split()
)
#: Characters that end a word.
BREAKS = "\t\n\x0b\x0c\r\"#%&'()*+,-./:;<=>?[\\]^_`{}~«»“”‘’„…–—\xa0"
FOLDS = str.maketrans(LOOKALIKES | dict.fromkeys(BREAKS, " ") | dict.fromkeys("​‌‍⁠﻿\xad", ""))
_MARKS = re.compile("[̀-ͯ]+")
STEMS = range(3, 9)


def fold(text: str) -> str:
    """Lower-case words of plain letters, with a blank on both sides."""
    text = text.lower()
    if not text.isascii():
        text = _MARKS.sub("", unicodedata.normalize("NFKD", text))
    return f" {text.translate(FOLDS)} "


@dataclass
class Lexicon:
    """Terms with weights, exception phrases, and the scale that turns hits into a score.

    Terms and phrases are folded and start with a blank; one that also ends with a
    blank is a whole word or phrase, any other the beginning of one.
    """

    weights: dict[str, float]
    exceptions: list[str]
    scale: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found

    def score(self, text: Column | str) -> Column:
        """Score from 0 to 1 of each text; null and empty texts score as texts without a hit."""
        lexicon = self

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton = lexicon.automaton()
            for texts in batches:
                hits = np.array([features(automaton, t or "") for t in texts]).reshape(-1, 2)
                yield pd.Series(probability(lexicon.scale, hits))

        return score(F.col(text) if isinstance(text, str) else text)


def matched(automaton: ahocorasick.Automaton, folded: str) -> dict[int, float]:
    """Start and weight of every term outside exceptions; the heaviest counts at a word."""
    terms: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        start = end - length + 1
        if weight is None:
            spared.append((start, end))
        elif weight > terms.get(start, 0.0):
            terms[start] = weight
    for start, end in spared:
        for at in [x for x in terms if start <= x < end] if len(terms) < end - start else range(start, end):
            terms.pop(at, None)
    return terms


def features(automaton: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """Summed weight, and weight for a thousand words, both on a log scale."""
    folded = fold(text)
    total = sum(matched(automaton, folded).values())
    return np.log1p(total), np.log1p(1000 * total / (folded.count(" ") + 1))


def stems(text: str) -> set[str]:
    """Whole words of a text and their beginnings, as lexicon terms."""
    words = {w for w in fold(text).split(" ") if len(w) >= STEMS[0]}
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if n <= len(w)}


def phrases_around(automaton: ahocorasick.Automaton, text: str) -> set[str]:
    """Words that hold a term, alone and with each neighbour."""
    folded, found = fold(text), set()
    for start in matched(automaton, folded):
        end = folded.index(" ", start + 1)
        after, before = folded.find(" ", end + 1), folded.rfind(" ", 0, start)
        found |= {folded[start : end + 1]} | ({folded[start : after + 1]} if after > 0 else set()) | ({folded[before : end + 1]} if before >= 0 else set())
    return found


def count_by_label(sample: DataFrame, terms_of: Callable[..., set[str]], lexicon: Lexicon | None = None) -> DataFrame:
    """In how many toxic and clean texts each term occurs.

    ``terms_of`` gets a text, after the lexicon's automaton if there is a lexicon.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter(), Counter()
        given = [lexicon.automaton()] if lexicon else []
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[label].update(terms_of(*given, text))
        for label, terms in enumerate(counts):
            yield pd.DataFrame({"term": pd.Series(list(terms), dtype=object), "clean": list(terms.values()) if not label else 0, "toxic": list(terms.values()) if label else 0})

    return sample.mapInPandas(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def learn_lexicon(sample: DataFrame, *, evidence: float = 20.0, most_terms: int = 2000, exception_texts: int = 3) -> Lexicon:
    """Learn terms, exceptions and scale from ``text`` and ``label``.

    A term needs a log-likelihood ratio of ``evidence`` in favour of toxic texts;
    its weight is its log odds ratio.  A phrase around a term is an exception if
    it occurs in ``exception_texts`` clean texts and no more often in toxic ones
    than in clean ones of the same number.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    base = toxic / max(toxic + clean, 1)
    if not 0 < base < 1:
        return Lexicon({}, [], fit_logistic(np.zeros((toxic + clean, 2)), np.full(toxic + clean, base)))
    part, seen = F.col("toxic") / (F.col("toxic") + F.col("clean")), F.col("toxic") + F.col("clean")
    surprise = 2 * (F.col("toxic") * F.log(part / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - base))).otherwise(0.0))
    terms = (
        count_by_label(sample, stems)
        .where((F.col("toxic") > 0) & (seen > 0))
        .where((part > base) & (surprise >= evidence))
        .withColumn("weight", F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1)))
        .where("weight > 1")
        .orderBy(surprise.desc(), "term")
        .limit(most_terms)
        .collect()
    )
    lexicon = Lexicon({r["term"]: r["weight"] for r in terms}, [], np.zeros(3))
    around = count_by_label(sample, phrases_around, lexicon)
    spared = around.where((F.col("clean") >= exception_texts) & (F.col("toxic") * clean <= F.col("clean") * toxic))
    lexicon.exceptions = [r["term"] for r in spared.orderBy(F.desc("clean"), "term").limit(most_terms).collect() if r["term"] not in lexicon.weights]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            hits = np.array([features(automaton, t) for t in batch["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"total": hits[:, 0], "dense": hits[:, 1], "label": batch["label"]})

    measured = sample.mapInPandas(measure, "total double, dense double, label int").toPandas()
    lexicon.scale = fit_logistic(measured[["total", "dense"]].to_numpy(), measured["label"].to_numpy())
    return lexicon


def train(docs: DataFrame, labels: DataFrame, *, rows: int = 10_000) -> Lexicon:
    """A lexicon from about ``rows`` documents with a ``toxic`` label."""
    return learn_lexicon(materialize(labelled_sample(docs, labels, "toxic", rows=rows), "toxic-sample"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold_of("doc_id", 5) == 0
    lexicon = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), lexicon.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
