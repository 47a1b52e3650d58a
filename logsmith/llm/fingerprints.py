"""Document fingerprints as invertible Bloom lookup tables of paragraph digests.

A text is cut at sentence and line ends into paragraphs, and where none come
for long, at places that the characters themselves choose.  So an edit changes
only the paragraphs it touches, however long the text is.  Each paragraph's
digest is added to three cells of a small table.  Subtracting the tables of
two texts leaves only the paragraphs that differ, and these are peeled off:
a cell with one digest names it, and taking it out of its other cells frees
more.  If cells stay mixed up, too many paragraphs differ for the table.  Then a
table four times as large is built, as four tables that each take the digests with
one value of two bits, and those of them that stay mixed up grow in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsmith.sources.kept import keep

#: Bits of a digest that name its cells in the three thirds of a table, which have 16 cells each.
TABLE_BITS = 12
PEEL_ROUNDS = 16
#: A table grows by this many bits of the digests, until two digests can't share one.
GROWTH_BITS = 2
SENTENCE_END = r"(?<=[.!?]\s)|(?<=[\n。！？])"
#: Characters from which a sentence is cut further, on average every ``CUT_EVERY`` characters.
LONG_SENTENCE = 400
CUT_EVERY = 64


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _cut(sentence: Column) -> Column:
    """Parts of a long sentence, which end where the hash of the last three characters says so."""

    def parts(letters: Column) -> Column:
        ends = lambda i: F.pmod(F.xxhash64(F.get(letters, i - 2), F.get(letters, i - 1), F.get(letters, i)), F.lit(CUT_EVERY)) == 0
        return F.split(F.array_join(F.transform(letters, lambda c, i: F.when(ends(i), F.concat(c, F.lit("\n"))).otherwise(c)), ""), "\n")

    return _let(F.split(sentence, ""), parts)


def paragraphs(text: Column) -> Column:
    """Distinct digests of the text's paragraphs."""
    parts = F.transform(F.split(text, SENTENCE_END), lambda s: F.when(F.length(s) >= LONG_SENTENCE, _cut(s)).otherwise(F.array(s)))
    return F.array_distinct(F.transform(F.filter(F.flatten(parts), lambda p: p != ""), lambda p: F.xxhash64(p)))


def _dealt(digests: Column, bit: int) -> Column:
    """Four arrays: the digests by the value of their two bits from ``bit`` on."""
    values = F.array(*[F.lit(value << bit).cast("long") for value in range(4)])
    return F.transform(values, lambda value: F.filter(digests, lambda d: d.bitwiseAND(F.lit(3 << bit).cast("long")) == value))


def _table(digests: Column) -> Column:
    """Three arrays of cells of ``n`` digests, their exclusive or ``key``, and that of their hashes ``check``.

    Four bits of a digest name its cell in each third.
    """
    none = F.lit(0).cast("long")

    def cell(own: Column) -> Column:
        return F.struct(
            F.size(own).alias("n"), F.aggregate(own, none, lambda a, d: a.bitwiseXOR(d)).alias("key"),
            F.aggregate(own, none, lambda a, d: a.bitwiseXOR(F.xxhash64(d))).alias("check"),
        )

    def third(bit: int) -> Column:
        return F.transform(F.flatten(F.transform(_dealt(digests, bit + 2), lambda some: _dealt(some, bit))), cell)

    return F.array(third(0), third(4), third(8))


def _subtract(a: Column, b: Column) -> Column:
    cell = lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"), x["check"].bitwiseXOR(y["check"]).alias("check"))
    return F.zip_with(a, b, lambda x, y: F.zip_with(x, y, cell))


def _only_in_each(cells: Column) -> Column:
    """``first`` and ``second``: how many digests only one of the two texts has.  Null if cells stay mixed up."""

    bits = F.array(*[F.struct(F.lit(15 << third).cast("long").alias("mask"), F.lit(value << third).cast("long").alias("value")) for third in (0, 4, 8) for value in range(16)])
    in_use = lambda c: (c["n"] != 0) | (c["key"] != 0) | (c["check"] != 0)
    names_one = lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"])

    def less(c: Column, taken: Column) -> Column:
        without = lambda field: F.aggregate(taken, c[field], lambda left, s: left.bitwiseXOR(s[field])).alias(field)
        return F.struct(F.aggregate(taken, c["n"], lambda left, s: left - s["n"]).alias("n"), without("key"), without("check"), c["mask"].alias("mask"), c["value"].alias("value"))

    def peel(state: Column, _: Column) -> Column:
        def remove(found: Column) -> Column:
            def clean(c: Column) -> Column:
                taken = F.filter(found, lambda s: s["key"].bitwiseAND(c["mask"]) == c["value"])
                return _let(taken, lambda t: F.when(F.size(t) == 0, c).otherwise(less(c, t)))

            count = lambda n: F.size(F.filter(found, lambda s: s["n"] == n))
            return F.struct(
                F.filter(F.transform(F.filter(state["cells"], lambda c: ~names_one(c)), clean), in_use).alias("cells"),
                (state["first"] + count(1)).alias("first"), (state["second"] + count(-1)).alias("second"), (F.size(found) == 0).alias("ended"),
            )

        named = F.transform(F.filter(state["cells"], names_one), lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"), c["check"].alias("check")))
        return F.when(state["ended"], state).otherwise(_let(F.array_distinct(named), remove))

    placed = F.zip_with(F.flatten(cells), bits, lambda c, place: F.struct(*[c[f].alias(f) for f in ("n", "key", "check")], *[place[f].alias(f) for f in ("mask", "value")]))
    start = F.struct(F.filter(placed, in_use).alias("cells"), F.lit(0).alias("first"), F.lit(0).alias("second"), F.lit(False).alias("ended"))
    done = lambda s: F.when(F.size(s["cells"]) == 0, F.struct(s["first"].alias("first"), s["second"].alias("second")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, peel, done)


def _with_larger_tables(a: Column, b: Column) -> Column:
    """What ``_only_in_each`` says of two lists of digests, from tables that grow where they stay mixed up."""

    def grow(pair: Column, step: Column) -> Column:
        value = lambda d: F.call_function("shiftrightunsigned", d, TABLE_BITS + step * GROWTH_BITS).bitwiseAND(F.lit((1 << GROWTH_BITS) - 1))
        part = lambda digests, i: F.filter(digests, lambda d: value(d) == i)
        parts = F.transform(F.sequence(F.lit(0), F.lit((1 << GROWTH_BITS) - 1)), lambda i: F.struct(part(pair["a"], i).alias("a"), part(pair["b"], i).alias("b")))
        return F.filter(parts, lambda p: (F.size(p["a"]) > 0) | (F.size(p["b"]) > 0))

    def retry(state: Column, step: Column) -> Column:
        peeled = lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b"), _only_in_each(_subtract(_table(p["a"]), _table(p["b"]))).alias("only"))
        count = lambda tried, side: F.aggregate(tried, state[side], lambda n, t: n + F.coalesce(t["only"][side], F.lit(0)))
        mixed_up = lambda tried: F.transform(F.filter(tried, lambda t: t["only"].isNull()), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b")))
        larger = F.transform(F.flatten(F.transform(state["open"], lambda pair: grow(pair, step))), peeled)
        return F.when(F.size(state["open"]) == 0, state).otherwise(
            _let(larger, lambda tried: F.struct(mixed_up(tried).alias("open"), count(tried, "first").alias("first"), count(tried, "second").alias("second")))
        )

    start = F.struct(F.array(F.struct(a.alias("a"), b.alias("b"))).alias("open"), F.lit(0).alias("first"), F.lit(0).alias("second"))
    steps = F.sequence(F.lit(0), F.lit((64 - TABLE_BITS) // GROWTH_BITS - 1))
    return F.aggregate(steps, start, retry, lambda s: F.struct(s["first"].alias("first"), s["second"].alias("second")))


def fingerprint(digests: Column) -> Column:
    """From ``paragraphs(text)``: the ``digests`` and the ``cells`` of their table."""
    return _let(digests, lambda d: F.struct(d.alias("digests"), _table(d).alias("cells")))


def as_string(print_: Column) -> Column:
    """The fingerprint's cells as text: ``n:key:check`` of each cell in use."""
    cell = lambda c: F.when(c["n"] == 0, F.lit("")).otherwise(F.concat_ws(":", c["n"], F.hex(c["key"]), F.hex(c["check"])))
    return F.array_join(F.transform(F.flatten(print_["cells"]), cell), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two fingerprints have in common, 0 to 1.  Two empty texts are alike."""
    differing = F.coalesce(_only_in_each(_subtract(a["cells"], b["cells"])), _with_larger_tables(a["digests"], b["digests"]))

    def share(differ: Column) -> Column:
        either = F.size(a["digests"]) + differ["second"]
        return F.when(either == 0, F.lit(1.0)).otherwise((F.size(a["digests"]) - differ["first"]) / either)

    return _let(differing, share)


def next_documents(docs: DataFrame) -> DataFrame:
    """For each different row (by ``doc_id`` and text) the one after it, and after the last the first.

    Returns ``doc_id, text_hash, copies, next_id, next_hash``.  Keys are sorted
    in ranges; only the first key of each range passes through one task.
    """
    keys = docs.groupBy("doc_id", F.xxhash64("text").alias("text_hash")).agg(F.count(F.lit(1)).alias("copies"))
    ranged = keep(keys.repartitionByRange("doc_id", "text_hash").withColumn("range", F.spark_partition_id()), "document-order")
    key = F.struct("doc_id", "text_hash")
    firsts = ranged.groupBy("range").agg(F.min(key).alias("first"))
    ends = firsts.select("range", F.coalesce(F.lead("first").over(Window.orderBy("range")), F.min("first").over(Window.partitionBy(F.lit(1)))).alias("after"))
    following = F.lead(key).over(Window.partitionBy("range").orderBy("doc_id", "text_hash"))
    return ranged.withColumn("next", following).join(ends, "range").select(
        "doc_id", "text_hash", "copies", F.coalesce("next", "after").alias("next")
    ).select("doc_id", "text_hash", "copies", F.col("next.doc_id").alias("next_id"), F.col("next.text_hash").alias("next_hash"))


def compare_with_edit_and_next(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and an edited version of it, whose last quarter is the start of the next document's text.

    Returns ``doc_id, n_chars, edited`` (the edited text), ``print,
    edited_print, near_edited, near_next``.  Null texts count as empty.
    Repeated rows are one document in the order and give repeated results.
    """
    # One key for both joins and the removal of repeats, so that whole texts are shuffled once; nulls in a struct are equal.
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    texts = docs.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text")).groupBy("key").agg(F.first("text").alias("text"))
    sizes = docs.groupBy(key.alias("key")).agg(F.max(F.floor(F.coalesce(F.length("text"), F.lit(0)) / 4)).alias("quarter"))
    # A hash is never null; saying so gives all keys one type, which spares another shuffle.
    as_key = lambda doc_id, text_hash: F.struct(F.col(doc_id).alias("doc_id"), F.coalesce(text_hash, F.lit(0)).alias("text_hash"))
    order = next_documents(docs).select(as_key("doc_id", "text_hash").alias("key"), "copies", as_key("next_id", "next_hash").alias("next")).join(sizes, "key")
    after = order.join(texts.withColumnRenamed("key", "next"), "next").select(
        "key", "copies", "quarter", F.left("text", F.col("quarter").cast("int")).alias("start"), paragraphs(F.col("text")).alias("next_digests")
    )
    pairs = texts.join(after, "key")
    size = F.length("text")
    edited = F.concat(F.left("text", (size - F.col("quarter")).cast("int")), "start")
    pairs = pairs.select("key.doc_id", "copies", size.cast("long").alias("n_chars"), edited.alias("edited"), paragraphs(F.col("text")).alias("digests"), "next_digests")
    pairs = pairs.withColumn("edited_digests", paragraphs(F.col("edited")))
    prints = {name: fingerprint(F.col(f"{kind}digests")) for name, kind in (("print", ""), ("edited_print", "edited_"), ("next_print", "next_"))}
    pairs = pairs.select("copies", "doc_id", "n_chars", "edited", *[p.alias(name) for name, p in prints.items()])
    found = pairs.select("copies", "doc_id", "n_chars", "edited", "print", "edited_print", likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), likeness(F.col("print"), F.col("next_print")).alias("near_next"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "copy")
