"""Mixing sources to target weights with hash-threshold histograms.

Every document draws a ticket, a hash of its id and text.  A source that must
give a fraction of its words gives the documents with the lowest tickets.  The
ticket that ends the fraction is found without sorting: words are summed by
source and leading ticket bits, the bucket in which the budget runs out is
found from the running sums, and only that bucket is summed again by the next
bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsmith.sources.kept import keep

#: Leading ticket bits that each level of the histogram resolves.
LEVEL_BITS = 12
LEVELS = 3
TICKET_BITS = 63


def word_count(text: Column) -> Column:
    """Words separated by space, tab, line feed, vertical tab, form feed or carriage return; null has none."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "x")
    return F.length(F.rtrim(marks, F.lit(" \t\n\x0b\f\r"))).cast("long")


def _ticket() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    ``sizes`` has one row per source.  Sources in code point order (null last)
    take the weights in turn and split ``share`` times all words by them; no
    source gives more than ``most`` times its own words, and what it can't
    give is split among the others.  That is one water level: a source gives
    ``level * weight`` or its limit.  The windows see one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(float(most))).alias("limit"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    rows = rows.withColumn("level", (budget - before) / rest)
    open_level = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(open_level * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def _cutoffs(tickets: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``passes`` (whole copies of the source) and ``cutoff`` (tickets below it give one copy more)."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = targets.withColumn("passes", whole.cast("long"))
    plan = plan.withColumn("left", F.col("target") - F.col("passes") * F.col("source_size")).withColumn("cutoff", F.lit(0).cast("long"))
    shift = TICKET_BITS
    for _ in range(LEVELS):
        above, shift = shift, shift - LEVEL_BITS
        t, p = tickets.alias("t"), plan.alias("p")
        inside = t.join(p, F.col("t.source").eqNullSafe(F.col("p.source")))
        if above < TICKET_BITS:
            inside = inside.where(F.shiftright("ticket", above) == F.shiftright("cutoff", above))
        sums = inside.groupBy(F.col("t.source").alias("source"), F.shiftright("ticket", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        s = sums.withColumn("upto", running).alias("s")
        edge = (
            s.join(p, F.col("s.source").eqNullSafe(F.col("p.source")))
            .where((F.col("upto") > F.col("left")) & (F.col("upto") - F.col("words") <= F.col("left")))
            .select(F.col("s.source").alias("source"), "bucket", "words", (F.col("upto") - F.col("words")).alias("below"))
        )
        e = edge.alias("e")
        plan = p.join(e, F.col("p.source").eqNullSafe(F.col("e.source")), "left").select(
            "p.source", "source_size", "target", "passes",
            (F.col("left") - F.coalesce("below", F.lit(0))).alias("left"),
            F.coalesce(F.shiftleft("bucket", shift), "cutoff").alias("cutoff"),
            F.col("words").alias("edge_words"),
        )
        plan = keep(plan, "mix-plan")
    # The last bucket holds one document, or repeats of one: it goes to the nearer side.
    nearer = F.when(F.col("left") * 2 > F.col("edge_words"), F.lit(1 << shift)).otherwise(F.lit(0))
    partly = F.col("target") > F.col("passes") * F.col("source_size")
    cutoff = F.when(partly, F.col("cutoff") + nearer).otherwise(F.lit(0))
    return plan.select("source", "source_size", "target", "passes", cutoff.alias("cutoff"))


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``row`` (the document, all its columns as one struct), ``size`` in
    words, ``source_size``, ``target`` and ``copies`` (0 up to ``most``).
    A null text has size 0, a null source is a source of its own, identical
    rows are taken alike, and an empty table gives an empty result.  A source's
    words come as near its target as whole documents allow.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col("source"), word_count(F.col("text")).alias("size"), _ticket().alias("ticket"))
    tickets = keep(sized.select("source", "size", "ticket"), "mix-tickets")
    sizes = tickets.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = _cutoffs(tickets, source_targets(sizes, weights, share, most))
    d, p = sized.alias("d"), plan.alias("p")
    extra = (F.col("ticket") < F.col("cutoff")).cast("long")
    return d.join(p, F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "row", "size", "source_size", "target", (F.col("passes") + extra).alias("copies")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns."""
    taken = mix(docs, **settings).where("copies > 0")
    return taken.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")
