"""What the end of a log line tells about a visit: the page that linked here and the browser.

The stored table lacks both, so these reports read raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.functions.lines import line_tail
from logsmith.functions.predicates import count_rows, url_path
from logsmith.operators.parse import accepted, parse_lines

NOTHING = "-"


def _with_tail(raw: DataFrame, column: str) -> DataFrame:
    """Accepted rows with ``quoted``: the double-quoted texts after the status, referrer first, then user agent."""
    rows = accepted(parse_lines(raw, column), keep=("line",))
    quoted = F.regexp_extract_all(line_tail(F.col("line")), F.lit('"([^"]*)"'), 1)
    return rows.withColumn("quoted", quoted)


def broken_link_referrers(raw: DataFrame, column: str = "value") -> DataFrame:
    """Per referrer and missing path (status 404): requests and the time of the latest one.

    Lines without a referrer, or with a blank one or ``-``, don't count.
    """
    missing = _with_tail(raw, column).where(F.col("StatusCode") == 404)
    found = missing.select(F.get("quoted", 0).alias("referrer"), url_path().alias("path"), "Timestamp")
    found = found.where((F.trim("referrer") != "") & (F.col("referrer") != NOTHING))
    return found.groupBy("referrer", "path").agg(count_rows().alias("requests"), F.max("Timestamp").alias("last_seen"))


def agent_family(agent: Column) -> Column:
    """The product that names a browser or program: the last one, but Chrome for a Safari that also says Chrome.

    A product is a word with a name before a slash; text in parentheses is
    left out.  An agent without a product is its own family, and a missing or
    blank one is ``-``.
    """
    words = F.split(F.regexp_replace(agent, r"\([^)]*\)?", " "), " ")
    names = F.transform(F.filter(words, lambda w: F.instr(w, "/") > 1), lambda w: F.substring_index(w, "/", 1))
    last = F.get(names, F.size(names) - 1)
    family = F.when((last == "Safari") & F.array_contains(names, "Chrome"), F.lit("Chrome")).otherwise(last)
    own = F.nullif(F.trim(agent), F.lit(""))
    return F.coalesce(family, own, F.lit(NOTHING))


def client_user_agents(raw: DataFrame, column: str = "value") -> DataFrame:
    """Requests per user agent family; they sum to the accepted lines.

    Equal agents are counted first, so each different text is taken apart once.
    """
    agents = _with_tail(raw, column).groupBy(F.get("quoted", 1).alias("agent")).agg(count_rows().alias("requests"))
    return agents.groupBy(agent_family(F.col("agent")).alias("family")).agg(F.sum("requests").alias("requests"))
