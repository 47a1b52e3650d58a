"""Quality rules: a table of thresholds over ratios of each text, compiled into one projection.

Length, symbol, stop-word and line ratios are worked out with built-in
functions, and every rule of the table becomes one comparison.  Texts are kept
if no rule fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.operators.parse import freeze

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
#: The most common function words of English, French, German and Spanish.
STOP_WORDS = (
    *"a an and are as at be by for from in is it not of on or that the this to was with you".split(),
    *"au aux ce dans des du elle en est et il la le les ne par pas pour que qui se sur un une".split(),
    *"auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu".split(),
    *"al con de del el es la las lo los no para por que se su un una y".split(),
)


class Rule(NamedTuple):
    """A text fails if ``measure`` is below ``least`` or above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("too few words", "n_words", least=50),
    Rule("repeated word runs", "repeat_ratio", most=0.5),
    Rule("word length", "mean_word_chars", least=2, most=15),
    Rule("too many symbols", "symbol_ratio", most=0.1),
    Rule("too many exclamations", "exclamation_ratio", most=0.1),
    Rule("no running text", "stop_word_ratio", least=0.02),
    Rule("repeated lines", "duplicate_line_ratio", most=0.3),
)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words stand in a run of ``window`` words that occurs twice or more.

    Runs are compared by 64-bit hashes.  They are sorted, so that equal ones
    are neighbours; the time stays near linear for texts of any length.
    """
    count = F.size(words) - window + 1
    runs = F.transform(F.slice(words, 1, F.greatest(count, F.lit(0))), lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, window)]))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        again = lambda sorted_: F.filter(sorted_, lambda r, i: r["run"].eqNullSafe(F.get(sorted_, i - 1)["run"]) | r["run"].eqNullSafe(F.get(sorted_, i + 1)["run"]))
        starts = F.sort_array(F.transform(_once(placed, again), lambda r: r["at"]))
        # A run covers its words up to the start of the next repeated run.
        return _once(starts, lambda s: _sum(F.transform(s, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - at, F.lit(window))))))

    return _once(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(F.lit(0).cast("long")))


def measure(docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Counts and ratios of every text, with ``row`` (the document as a struct); null counts as empty.

    Words are apart by ASCII white space and lines by line feeds.  A line with
    a word that equals an earlier one is a duplicate.  Ratios of nothing are 0.
    """
    trimmed = F.btrim("text", F.lit(SPACES))
    parts = freeze(docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")), {
        "row": F.col("row"),
        "words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+")),
        "lines": F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""),
        "marks": F.regexp_replace("text", f"[^{SYMBOLS}!]+", ""),
    })
    long = lambda c: c.cast("long")
    counts = freeze(parts, {
        "row": F.col("row"),
        "n_words": long(F.size("words")),
        "word_chars": long(F.length(F.array_join("words", ""))),
        "n_symbols": long(F.length(F.translate("marks", "!", ""))),
        "n_exclamations": long(F.length(F.translate("marks", SYMBOLS, ""))),
        "n_stop_words": long(F.size(F.filter("words", lambda w: F.lower(w).isin(*sorted(set(stop_words)))))),
        "n_lines": long(F.size("lines")),
        "n_dup_lines": long(F.size("lines") - F.size(F.array_distinct("lines"))),
        "n_repeat_words": repeated_words(F.col("words")),
    })
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.select(
        "*",
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "n_words").alias("symbol_ratio"),
        ratio("n_exclamations", "n_words").alias("exclamation_ratio"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
        ratio("n_repeat_words", "n_words").alias("repeat_ratio"),
    )


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The measures of every text, ``failed`` (names of the rules it breaks, in the table's order) and ``kept``.

    Every row gives one row, repeated rows too.  A null or empty text is
    measured as empty, and an empty table gives an empty result.  The
    document's own columns stay apart in ``row``.
    """
    def broken(rule: Rule) -> Column:
        value, bounds = F.col(rule.measure), []
        if rule.least is not None:
            bounds.append(value < rule.least)
        if rule.most is not None:
            bounds.append(value > rule.most)
        fails = bounds[0] if len(bounds) == 1 else bounds[0] | bounds[1]
        return F.when(fails, F.lit(rule.name))

    failed = F.array_compact(F.array(*map(broken, rules))) if rules else F.array().cast("array<string>")
    return measure(docs).withColumn("failed", failed).withColumn("kept", F.size("failed") == 0)
