"""Trimming and tokenising of raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII white space, the
# information separators 0x1C-0x1F, NEL, no-break space, the Unicode space
# separators, and the line and paragraph separators.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

_OUTER_WHITESPACE = rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
# Printable ASCII, which is most text, is passed over first: looking up a character in the long class is slow.
TOKEN_PATTERN = rf"[!-~]++[^{WHITESPACE_CLASS}]*+|[^{WHITESPACE_CLASS}]++"


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def trim_spaces_and_tabs(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs only."""
    return F.btrim(c, F.lit(" \t"))


def tokens(c: Column) -> Column:
    """White-space separated tokens of a string, as an array."""
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)
