"""Row classifications used by many reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_error(status: Column | str = "StatusCode") -> Column:
    """Any status other than 200 is an error, NULL included."""
    return ~F.col(status).eqNullSafe(200) if isinstance(status, str) else ~status.eqNullSafe(200)


def url_path(url: Column | str = "URL") -> Column:
    """URL text before its first '?', or the whole URL when it has none."""
    u = F.col(url) if isinstance(url, str) else url
    return F.substring_index(u, "?", 1)


def is_valid_ipv4(ip: Column | str = "IPAddress") -> Column:
    """Four runs of decimal digits joined by dots, each run worth 0 to 255."""
    a = F.col(ip) if isinstance(ip, str) else ip
    parts = F.split(a, r"\.", -1)
    shape = a.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z")
    in_range = F.forall(parts, lambda p: p.try_cast("int") <= 255)
    return F.coalesce(shape & in_range, F.lit(False))


def status_class(status: Column | str = "StatusCode") -> Column:
    """'2xx' style class for 100 to 599, else 'other' (NULL included)."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when((s >= 100) & (s <= 599), F.concat(F.floor(s / 100).cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )


def bytes_or_zero(size: Column | str = "ResponseSize") -> Column:
    """Sum of non-NULL sizes, 0 when every size is NULL."""
    s = F.col(size) if isinstance(size, str) else size
    return F.coalesce(F.sum(s), F.lit(0)).cast("bigint")


def count_errors(status: Column | str = "StatusCode") -> Column:
    return F.count_if(is_error(status)).cast("bigint")


def count_rows() -> Column:
    """Number of rows in the group, repeats counted."""
    return F.count(F.lit(1))
