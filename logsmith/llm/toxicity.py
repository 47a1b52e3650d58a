"""Toxicity from a weighted lexicon that is matched in one pass by an Aho-Corasick automaton.

Texts are folded first: upper case, accented, full-width and look-alike letters
and digits that stand for letters become plain letters, letters apart by marks
("i.d.i.o.t") one word, and other marks spaces.
Entries are word beginnings, or whole words if they end with a space.  A match inside an exception phrase ("trash can")
doesn't count.  The weight found is set against the length of the text.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsmith.llm.quality import sample_texts

#: Labelled texts that training reads at most, and toxic texts that a learned entry occurs in at least.
SAMPLE_ROWS = 20_000
LEAST_TEXTS = 3
#: Insults known beforehand, and phrases in which they are harmless.
INSULTS = ("clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
EXCEPTIONS = ("clown fish", "clownfish", "pathetic fallacy", "trash bag", "trash bin", "trash can", "trashcan")
KNOWN_WEIGHT = 4.0
STEM_LENGTHS = range(4, 10)
SHORT_WORDS = (2, 3)  # lengths of words that are learned whole

_MARKS = {code: " " for code in (*range(32), *range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127), 0xA0)}
_LOOK_ALIKE = str.maketrans("АаВЕеКкМНОоРрСсТтУуХхІіЈјЅѕԁ", "aabeekkmhooppccttyyxxiijjssd")  # Cyrillic
_LOOK_ALIKE |= str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορυχ", "abezhikmnoptyxaivopux")  # Greek
_STANDS_FOR = str.maketrans("0134579@$!|", "oieastgasii")
#: Accents once they are apart from their letters, and characters without width.
_UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200d\u2060\ufeff]+")
_SPELT_OUT = re.compile(r"(?<![a-z0-9])[a-z](?:[.*_-][a-z]){2,}(?![a-z0-9])")
_IN_WORD = re.compile(r"[0-9@$]+(?=[a-z])|(?<=[a-z])(?:[0-9@$]+|[!|]+(?=[a-z0-9]))")


def fold(text: str) -> str:
    """Lower case with disguises undone; words are apart by spaces and one stands at the start.

    Digits and signs become letters only beside letters, so that numbers and prices stay as they are.
    """
    if not text.isascii():
        text = _UNSEEN.sub("", unicodedata.normalize("NFKD", text)).translate(_LOOK_ALIKE)
    text = _SPELT_OUT.sub(lambda m: m[0][::2], text.lower())
    return " " + _IN_WORD.sub(lambda m: m[0].translate(_STANDS_FOR), text).translate(_MARKS)


@dataclass
class Lexicon:
    """Weights of word beginnings, exception phrases, and the coefficients that turn the found weight into a score."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slope: float = 2.0
    length_slope: float = 0.2
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            machine.add_word(fold(entry), (len(fold(entry)), weight))
        for phrase in self.exceptions:
            machine.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        machine.make_automaton()
        return machine

    def measure(self, machine: ahocorasick.Automaton, text: str) -> tuple[float, float]:
        """The weight found and the number of words.  Of the entries that begin one word the heaviest counts."""
        folded = fold(text) + " "
        found: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (size, weight) in machine.iter(folded):
            begin = end - size + 1
            if weight:
                found[begin] = max(found.get(begin, 0.0), weight)
            else:
                harmless.append((begin, end))
        total = sum(w for at, w in found.items() if not any(a <= at <= b for a, b in harmless))
        return total, folded.count(" ") - 1

    def score(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(measured) @ [self.slope, self.length_slope, self.offset], -30, 30)))


def _inputs(measured: np.ndarray) -> np.ndarray:
    weight, words = measured.reshape(-1, 2).T
    return np.column_stack([np.log1p(weight), np.log1p(1000 * weight / np.maximum(words, 20)), np.ones(len(weight))])


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            found = {word for word in fold(text or "").split() if not word.isdigit()}
            counts[label].update({word[:n] for word in found for n in STEM_LENGTHS if len(word) >= n})
            counts[label].update(f"{word} " for word in found if len(word) in SHORT_WORDS)
    stems = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)], ["stem", "clean", "toxic"])


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learns entries that mark toxic texts from ``labels`` (``doc_id, label``; 1 is toxic), beside the known ones.

    An entry must occur in ``LEAST_TEXTS`` toxic texts, be ten times as common
    there as in the others, and so often that chance would give less than one
    such entry among all that were tried.  Without toxic or without clean
    texts the known lexicon and its default coefficients stay.
    """
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    sample = sample_texts(docs, labels, rows).select("text", "label")
    lexicon = Lexicon(dict.fromkeys(INSULTS, KNOWN_WEIGHT))
    size = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(size) < 2:
        return lexicon
    counts = sample.mapInArrow(_count_stems, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    tried = counts.where(F.col("toxic") >= LEAST_TEXTS).toArrow()
    clean, toxic = (tried[c].to_numpy().astype(float) for c in ("clean", "toxic"))
    odds = np.log((toxic + 0.5) / (clean + 0.5) * size[0] / size[1])
    # The chance of so many toxic texts among those with the entry is at most exp(-surprise).
    share = size[1] / (size[0] + size[1])
    surprise = toxic * np.log(toxic / (clean + toxic) / share) + clean * np.log(np.maximum(clean, 1) / (clean + toxic) / (1 - share))
    marks = (odds > np.log(10)) & (surprise > np.log(max(len(odds), 1)))
    learned = {stem: (n, weight) for stem, n, weight in zip(tried["stem"].filter(pa.array(marks)).to_pylist(), toxic[marks], odds[marks], strict=True)}
    # Of nested beginnings with the same texts only the longest tells something.
    nested = {(stem[:k], n) for stem, (n, _) in learned.items() for k in range(1, len(stem))}
    for stem, (n, weight) in sorted(learned.items()):
        if (stem, n) not in nested:
            lexicon.weights.setdefault(stem, float(min(weight, 8.0)))
    measured = sample.mapInArrow(_measuring(lexicon, "label"), "label int, weight double, words double").toArrow()
    x, y = np.column_stack([measured["weight"].to_numpy(), measured["words"].to_numpy()]), measured["label"].to_numpy()
    order = np.lexsort((x[:, 1], x[:, 0], y))
    a, y = _inputs(x[order]), y[order]
    theta = np.array([lexicon.slope, lexicon.length_slope, lexicon.offset])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(a @ theta, -30, 30)))
        grad = a.T @ (p - y) + 0.1 * (theta - [lexicon.slope, lexicon.length_slope, lexicon.offset])
        theta -= np.clip(np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(3), grad), -1, 1)
    lexicon.slope, lexicon.length_slope, lexicon.offset = map(float, theta)
    return lexicon


def _measuring(lexicon: Lexicon, carried: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in batches:
            found = np.array([lexicon.measure(machine, text or "") for text in batch.column("text").to_pylist()], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(carried), pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], [carried, "weight", "words"])

    return run


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Returns ``row`` (the document as a struct), ``score`` (0 to 1, higher is more toxic) and ``weight`` (of the entries found).

    Null and empty texts hold no entry and get the lowest score.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    measure = _measuring(lexicon, "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in measure(batches):
            x = np.column_stack([batch.column("weight").to_numpy(), batch.column("words").to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(lexicon.score(x), pa.float64()), batch.column("weight")], ["row", "score", "weight"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType()), T.StructField("weight", T.DoubleType())]))
