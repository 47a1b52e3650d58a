"""The access-log line format.

A line is accepted when it starts with

    <address or NULL> - - [<time>] "<request>" <status>

followed by the end of the line or by a space and optional size digits;
anything after that (referrer, user agent) may follow.  The address is
four dot-joined digit runs, not range-checked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: 1 address, 2 time, 3 request, 4 status, 5 size.
LINE_PATTERN = r'(?s)^(NULL|[0-9]+(?:\.[0-9]+){3}) - - \[(.*?)\] "(.*?)" ([0-9]+)(?: ([0-9]*)|\z)'
# The same line, with everything after its status as the last group.
TAIL_PATTERN = r'(?s)^(?:NULL|[0-9]+(?:\.[0-9]+){3}) - - \[.*?\] ".*?" [0-9]+( .*|)\z'
LINE_GROUPS = ("address", "time", "request", "status", "size")

# Time text: dd/Mon/yyyy:HH:mm:ss with an optional " +hhmm" or " -hhmm".
TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}( [+-][0-9]{4})?$"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def line_groups(line: Column) -> dict[str, Column]:
    """The five captures of the line pattern; all '' when the line does not match."""
    return {n: F.regexp_extract(line, LINE_PATTERN, i + 1) for i, n in enumerate(LINE_GROUPS)}


def line_tail(line: Column) -> Column:
    """What follows the status: size, referrer and user agent."""
    return F.regexp_extract(line, TAIL_PATTERN, 1)


def access_time(time_text: Column) -> Column:
    """Instant of an access-log time; a missing offset means UTC.

    NULL for text that is not a real date and time (31 Feb, hour 24, a
    malformed offset).
    """
    with_offset = F.when(F.length(time_text) == 20, F.concat(time_text, F.lit(" +0000"))).otherwise(time_text)
    return F.when(time_text.rlike(TIME_SHAPE), F.try_to_timestamp(with_offset, F.lit(TIME_FORMAT)))
