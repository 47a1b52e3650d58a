"""Quality rules against counts made in plain Python."""

from __future__ import annotations

import re
from collections import Counter

from logsmith.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_basic_rules(spark, docs, no_docs, rows):
    # Made-up texts: repeated runs that overlap, touch and end the text, repeated lines, symbols.
    odd = ["a b c a b c", "a a a a", "x a b c y a b c", "a b c d a b c d e", "same\nsame\n \n\nsame ", "# ** <p> | $5 & 10%", "\x0b a\x0cb\r\n", "é é é é 漢"]
    texts = docs.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    got = rules.measure(texts).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(got) == len(rows) + len(odd) and all(tuple(r[1:]) == counts(r.text) for r in got)
    for r in rules.judge(docs).select("row.text", "failed", "kept").collect():
        n_words, *_, n_repeated = counts(r.text)
        assert ("too few words" in r.failed) == (n_words < 50) and ("repeated word runs" in r.failed) == (100 * n_repeated > 50 * n_words)
        assert r.kept == (not r.failed)
    assert rules.judge(no_docs).count() == 0


def test_each_rule_of_the_table_refuses_its_kind_of_text(spark):
    # Made-up texts: one good one, and the same one spoilt in one way each.
    words = [f"{a}{b}" for a in "the of to mo ka li".split() for b in ("", *"bdfgklmnprst")]
    good = " ".join(words)
    texts = {
        good: [], " ".join(words[:49]): ["too few words"], good + "\n" + good: ["repeated word runs", "repeated lines"],
        " ".join(w + "quitelongword" for w in words) + " the of to": ["word length"], " ".join(w + "#" * (i % 5 == 0) for i, w in enumerate(words)): ["too many symbols"],
        " ".join(w + "!" * (i % 5 == 1) for i, w in enumerate(words)): ["too many exclamations"], " ".join(w + "x" for w in words): ["no running text"],
    }
    judged = rules.judge(spark.createDataFrame([(t,) for t in texts], "text string")).select("row.text", "failed").collect()
    assert {r.text: r.failed for r in judged} == texts


def test_an_own_table_of_rules(spark):
    docs = spark.createDataFrame([("one two",), ("one",), (None,)], "text string")
    own = [rules.Rule("short", "n_words", least=1), rules.Rule("long", "n_words", most=1)]
    assert [r.failed for r in rules.judge(docs, own).collect()] == [["long"], [], ["short"]]
    assert rules.judge(docs, []).where("kept").count() == 3
