"""Which client addresses belong to one visitor, by the ids that their URLs carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.params import may_hold
from logsmith.operators.components import components
from logsmith.operators.reports import explode_params

ID_PARAMETERS = ("member", "sid")
SHARED_BY = "member"
MOST_MEMBERS = 20


def visitor_identities(logs: DataFrame, parameters: tuple[str, ...] = ID_PARAMETERS, shared_by: str = SHARED_BY, most: int = MOST_MEMBERS) -> DataFrame:
    """Per client address, its visitor: ``ip, visitor`` (the smallest address that shared ids reach).

    An address with more than ``most`` values of ``shared_by`` is a crawler or
    a proxy, and links to nothing.  Each id links its addresses to the smallest
    of them, so an id that many addresses carry gives no pairs of them.
    """
    logs = logs.where(F.col("IPAddress").isNotNull()).withColumnRenamed("IPAddress", "ip")
    texts = logs.where(may_hold("QueryParams", *parameters)).select("ip", "QueryParams").distinct()
    ids = explode_params(texts, keep=("ip",)).where(F.col("parameter").isin(*parameters) & (F.col("value") != "")).distinct()
    shared = ids.where(F.col("parameter") == shared_by).groupBy("ip").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    ids = ids.join(shared, "ip", "left_anti")
    smallest = ids.groupBy("parameter", "value").agg(F.min("ip").alias("smallest"))
    links = ids.join(smallest, ["parameter", "value"]).select(F.col("ip").alias("a"), F.col("smallest").alias("b"))
    roots = components(links).withColumnRenamed("node", "ip")
    return logs.select("ip").distinct().join(roots, "ip", "left").select("ip", F.coalesce("root", "ip").alias("visitor"))
