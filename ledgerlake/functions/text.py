"""Text cleaning and CSV record splitting as Spark column expressions (JVM-side, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Java's whitespace plus the no-break spaces
# (U+00A0, U+2007, U+202F) and NEL (U+0085), which Java does not count.
WS = r"[\p{javaWhitespace}\u0085\u00A0\u2007\u202F]"

# A quoted part with "" escapes. Possessive loops keep long fields from backtracking.
_QUOTED = r'"((?:[^"]++|"")*+)"'

# One CSV field, starting at the line start or right after a comma (a look-behind, so an
# empty field never swallows the separator of the next one): a quoted part and what follows it
# up to the next comma, or a run of non-comma characters.
_CSV_FIELD = rf'(?<=^|,)({_QUOTED}[^,]*+|[^,]*+)'


# The same white space as a plain character set, for trimming without a regular expression:
# tab, line feed, vertical tab, form feed, carriage return, the four information separators,
# space, NEL, no-break space, Ogham space mark, the en quad to hair space range, line and
# paragraph separators, narrow no-break space, medium mathematical space, ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (Unicode-aware); inner characters are kept."""
    return F.btrim(c, F.lit(WS_CHARS))


def is_blank(c: Column) -> Column:
    """True for the empty string or white space only."""
    return strip_ws(c) == F.lit("")


def clean_text(c: Column) -> Column:
    """Strip surrounding white space; empty or null becomes null."""
    s = strip_ws(c)
    return F.when(s != F.lit(""), s)


def csv_raw_fields(line: Column) -> Column:
    """Split one CSV record into its fields, quotes still in place (see ``unquote``)."""
    return F.regexp_extract_all(line, F.lit(_CSV_FIELD), 1)


def unquote(f: Column) -> Column:
    """A field that starts with a quoted part loses that part's quotes, and ``""`` inside it
    becomes ``"``; text after the closing quote is kept."""
    quoted = F.regexp_extract(f, f"^{_QUOTED}", 1)
    rest = f.substr(F.length(quoted) + 3, F.length(f))
    plain = F.concat(F.regexp_replace(quoted, '""', '"'), rest)
    return F.when(f.startswith('"') & f.rlike(f"^{_QUOTED}"), plain).otherwise(f)


def csv_fields(line: Column) -> Column:
    """Split one CSV record into its fields.

    A field that starts with a double quote is quoted: the quotes are removed and ``""``
    inside becomes one quote. Everything else, text after the closing quote too, is kept byte for byte, white space included.
    An empty field is the empty string.
    """
    return F.transform(csv_raw_fields(line), unquote)
