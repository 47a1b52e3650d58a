"""Personal data: identifiers of known form, and others that stand where known ones do.

E-mail and IP addresses, card and phone numbers are found by their form.
What stands before a value introduces it: a label ("ticket: ...", "token = ..."),
or the last one, two or three words ("my passport number is ...").  These
patterns and the values make a graph.  Values of known form are the seeds; in
turns, patterns are scored by the values they introduce and values by their
patterns.  Words count only as far as values follow them, so that a common word
before a few identifiers says little.  Values of any form after a pattern that
scores high are personal data too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.sources.kept import keep

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_INSIDE = r"A-Za-z0-9_+/.@-"
#: Any value that may identify someone: of known form, a token of eight characters or more with a digit, or groups of digits.
VALUE = "|".join((
    EMAIL, IP, PHONE,
    rf"(?<![{_INSIDE}])[0-9](?:[\x20-]?[0-9]){{15,18}}+(?![A-Za-z0-9_/@-])",
    rf"(?<![{_INSIDE}])(?=[A-Za-z_+/.@-]*+[0-9])[{_INSIDE}]{{7,}}[A-Za-z0-9_+/-](?:={{1,2}}(?![={_INSIDE}]))?",
    rf"(?<![{_INSIDE}])\(?[0-9](?:[).-]?\x20?[0-9])++(?![A-Za-z0-9_/@-])",
))
LEAST_LENGTH = 8
#: A label of one word, and a colon or equals sign, at the end of what stands before a value.
LABEL = r"(?<![\p{L}\p{N}_])([\p{L}_]{2,30})[\"']?\x20?[:=]\x20?[\"']?$"
#: The space between words and a value, with an opening mark.
GAP = r"\s+[\"'(]?$"
MOST_WORDS = 3
BEFORE = 80  # characters that are read before a value
#: A secret in hexadecimal digits is a seed as well.
SECRET = r"^[0-9A-Fa-f]{32,}$"
OCTETS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"

#: Turns of scoring, the least score of a pattern, and the least number of different values it introduces.
TURNS = 3
LEAST_SCORE = 0.6
LEAST_VALUES = 3
#: Matches of one text that are placed together.
CHUNK = 128
MATCHES = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _chunks(items: Column) -> Column:
    """The items in runs of ``CHUNK``, so that no step of an aggregate copies a long list."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK)), lambda first: F.slice(items, first, CHUNK))


def _placed(parts: Column) -> Column:
    """Joins the matches of all chunks: those of a chunk start after the text (``at``) of the chunks before it."""
    starts = lambda ps: F.aggregate(ps, F.array(F.lit(0).cast("long")), lambda at, part: F.concat(at, F.array(F.element_at(at, -1) + part["at"])))

    def moved(part: Column, by: Column) -> Column:
        return F.transform(part["found"], lambda m: F.struct(m["kind"].alias("kind"), (m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["value"].alias("value"), m["before"].alias("before")))

    return _once(parts, lambda ps: F.flatten(F.zip_with(ps, F.slice(starts(ps), 1, F.size(ps)), moved)))


def _matches(text: Column, pattern: str, kind: str, before: int = 0) -> Column:
    """All matches as ``kind, start, end, value, before``; positions count code points, the end is exclusive.

    ``before`` holds up to so many characters between the last match and this one.
    """
    none = F.expr(f"CAST(array() AS {MATCHES})")

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["value"])
        one = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), item["value"].alias("value"), F.right(item["gap"], F.lit(before)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    items = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    found = _once(items, lambda all_: _once(_chunks(all_), lambda chunks: _placed(F.transform(
        chunks, lambda chunk: F.aggregate(chunk, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), add)))))
    return F.when(F.regexp_instr(text, F.lit(pattern)) > 0, found).otherwise(none)


def _known(text: Column) -> Column:
    """Identifiers of known form, by kind and start."""
    none = F.expr(f"CAST(array() AS {MATCHES})")
    kinds: list[tuple[str, str, str | None, Callable[[Column], Column] | None]] = [
        ("email", EMAIL, "@", None), ("ip", IP, None, lambda v: v.rlike(OCTETS)), ("card", CARD, None, _is_card), ("phone", PHONE, "+", _is_phone),
    ]
    parts = []
    for kind, pattern, sign, valid in kinds:
        found = _matches(text, pattern, kind)
        if valid:
            found = F.filter(found, lambda m: valid(m["value"]))
        parts.append(F.when(F.contains(text, F.lit(sign)), found).otherwise(none) if sign else found)
    return F.concat(*parts)


def _is_known(value: Column) -> Column:
    return value.rlike(f"^(?:{EMAIL})$") | value.rlike(OCTETS) | _is_card(value) & value.rlike(f"^(?:{CARD})$") | _is_phone(value) & value.rlike(f"^(?:{PHONE})$")


def _phrase(words: Column, last: Column, size: int) -> Column:
    """Hash of the ``size`` words up to the one at ``last``."""
    return F.xxhash64(F.lit(size), *[F.get(words, last - k) for k in range(size)])


def _patterns(before: Column) -> Column:
    """Hashes of the label at the end of ``before``, or else of its last words: ``pattern, labels`` (1 for a label)."""
    label = F.regexp_extract(before, LABEL, 1)
    words = F.split(F.regexp_replace(before, GAP, ""), r"\s+")
    pattern = lambda hash_, labels: F.struct(hash_.alias("pattern"), F.lit(labels).alias("labels"))
    phrases = F.array(*[pattern(_phrase(words, F.size(words) - 1, n), 0) for n in range(1, MOST_WORDS + 1)])
    return F.when(label != "", F.array(pattern(F.xxhash64(F.lit(0), label), 1))).when(before.rlike(GAP), phrases)


def _values(docs: DataFrame) -> DataFrame:
    """Every value with what introduces it: ``doc_id, text_hash, start, end, value, known, patterns``."""
    # Every value has a digit or an @, and looking for these first is cheap.
    found = docs.where(F.col("text").rlike("[0-9@]"))
    found = found.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(_matches(F.coalesce("text", F.lit("")), VALUE, "other", BEFORE)).alias("m"))
    found = found.select("doc_id", "text_hash", "m.*").withColumn("known", _is_known(F.col("value"))).where(F.col("known") | (F.length("value") >= LEAST_LENGTH))
    return found.select("doc_id", "text_hash", "start", "end", "value", "known", _patterns(F.lower("before")).alias("patterns"))


def _shares(docs: DataFrame, uses: DataFrame) -> DataFrame:
    """``pattern, share``: of the places where a pattern stands, the share that a value follows.  It is 1 for labels.

    ``uses`` has a row for each value after a pattern.  Patterns with fewer than ``LEAST_VALUES`` values are left out.
    """
    followed = uses.groupBy("pattern").agg(F.count(F.lit(1)).alias("followed"), F.count_distinct("value").alias("values"), F.max("labels").alias("labels"))
    followed = keep(followed.where(F.col("values") >= LEAST_VALUES), "value-patterns")
    words = docs.select(F.split(F.lower("text"), r"\s+").alias("words"))
    of_size = lambda n: F.transform("words", lambda _, i: _phrase(F.col("words"), i, n))
    phrases = words.select(F.explode(F.concat(*map(of_size, range(1, MOST_WORDS + 1)))).alias("pattern"))
    places = phrases.join(followed.where("labels = 0").select("pattern"), "pattern", "left_semi").groupBy("pattern").agg(F.count(F.lit(1)).alias("places"))
    share = F.when(F.col("labels") == 1, 1.0).otherwise(F.least(F.lit(1.0), F.col("followed") / F.col("places")))
    return followed.join(places, "pattern", "left").select("pattern", share.alias("share")).where(F.col("share") >= LEAST_SCORE)


def _discovered(docs: DataFrame) -> DataFrame:
    """Values after patterns that mostly introduce personal data: ``doc_id, text_hash, others``."""
    values = keep(_values(docs), "values")
    uses = values.select("*", F.inline("patterns")).drop("patterns")
    seed = F.col("known") | F.col("value").rlike(SECRET)
    edges = uses.groupBy("pattern", "value").agg(F.max(seed.cast("double")).alias("seed"))
    edges = keep(edges.join(_shares(docs, uses), "pattern"), "pattern-graph")
    scores = edges.groupBy("value").agg(F.max("seed").alias("score"))
    for turn in range(TURNS):
        patterns = edges.join(scores, "value").groupBy("pattern").agg(F.avg(F.col("score") * F.col("share")).alias("pattern_score"))
        if turn == TURNS - 1:
            break
        # A value is as sure as its surest pattern, and a seed stays one.
        scores = keep(edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("seed"), F.max("pattern_score")).alias("score")), "value-scores")
    sure = patterns.where(F.col("pattern_score") >= LEAST_SCORE).select("pattern")
    span = F.struct(F.lit("other").alias("kind"), "start", "end")
    return uses.where(~F.col("known")).join(sure, "pattern").groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(span)).alias("others"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Returns ``row`` (the document as a struct), ``known`` and ``spans``: arrays of ``kind, start, end``.

    ``known`` holds e-mail and IP addresses, card and phone numbers; ``spans``
    adds discovered identifiers of the kind ``other``.  Positions count code
    points.  Null and empty texts have none.
    """
    plain = F.transform(_known(F.coalesce("text", F.lit(""))), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    d = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), plain.alias("known")).alias("d")
    o = _discovered(docs).alias("o")
    joined = d.join(o, F.col("d.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("d.text_hash") == F.col("o.text_hash")), "left")
    return joined.select("row", "known", F.when(F.col("others").isNull(), F.col("known")).otherwise(F.concat("known", "others")).alias("spans"))


def masked_documents(docs: DataFrame) -> DataFrame:
    """The documents with every personal span replaced by its kind, as in ``<email>``; overlapping spans become one.  ``n_chars`` follows the new text."""
    found = personal_spans(docs)
    text = F.col("row.text")

    def mask(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        new = F.when(span["start"] >= state["at"], F.concat(state["text"], gap, F.lit("<"), span["kind"], F.lit(">"))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("text"))

    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(by_start, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")), mask, lambda s: F.concat(s["text"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    found = found.select("row", F.when(F.size("spans") > 0, masked).otherwise(text).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.when(F.col("masked").isNull(), F.col("row.n_chars")).otherwise(F.length("masked")).cast(docs.schema["n_chars"].dataType)}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
