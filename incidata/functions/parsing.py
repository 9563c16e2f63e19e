"""Tolerant parsing of the raw text fields of an incident record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-like date prefix: 4-digit year, 1-2 digit month and day, then either
# the end of the text or 'T' / a space followed by anything (a time part,
# line breaks included: (?s) lets '.' match them).
_ISO_DATE = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$"
# Day/month/year as the CSV export writes it.
_DMY_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# A decimal number: sign, digits with an optional fraction, optional exponent.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


# The white-space characters a regex \s matches: space, \t, \n, \x0B, \f, \r.
_WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.btrim(col, F.lit(_WHITE_SPACE))


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """A real calendar date from text parts, or null (never raises)."""
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return text.try_cast("date")


def parse_event_date(col: Column) -> Column:
    """Parse an extract/feed event date.

    Trim, turn every '/' into '-', then require year-month-day at the start,
    optionally followed by 'T' or a space and anything.  Impossible dates such
    as 2013-02-30 and partial texts such as '2011' or '2016-06' give null.
    Once the shape is checked, Spark's own date cast reads exactly that form
    (it ignores a 'T...' or ' ...' suffix).  Fast path: the usual form
    yyyy-mm-dd (almost every row) shows in four characters, without trimming
    and regex.
    """
    usual = (
        (F.substring(col, 5, 1) == "-")
        & (F.substring(col, 8, 1) == "-")
        & F.substring(col, 10, 1).between("0", "9")
        & F.substring(col, 11, 1).isin("", "T", " ")
    )
    text = F.replace(strip_ws(col), F.lit("/"), F.lit("-"))
    return F.when(usual, col.try_cast("date")).when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_dmy_date(col: Column) -> Column:
    """Parse a day/month/year date of the CSV export (1-2 digit day and month)."""
    text = strip_ws(col)
    ok = text.rlike(_DMY_DATE)
    return F.when(
        ok,
        _calendar_date(
            F.regexp_extract(text, _DMY_DATE, 3),
            F.regexp_extract(text, _DMY_DATE, 2),
            F.regexp_extract(text, _DMY_DATE, 1),
        ),
    )


def cast_quantity(col: Column, default: int = 1) -> Column:
    """Cast a victim count: decimal text rounded half away from zero.

    Null, empty or non-numeric text and values outside the 32-bit range give
    `default`.  Zero and negatives pass through.  The decimal(38, 18) cast is
    exact for every number that can fit an int, and anything wider is out of
    range anyway.
    """
    text = strip_ws(col)
    # Fast path: plain integer text (almost every row) casts straight to int,
    # which trims it too; it is null for anything else, including out-of-range integers.
    as_int = col.try_cast("int")
    # Digits past the 17th cannot change the rounding, but the cast would round them first.
    # An exponent may move them before the point, so they stay there.
    shortened = F.regexp_replace(text, r"([.][0-9]{17})[0-9]+$", "$1")
    number = F.when(text.rlike(_NUMBER), shortened.try_cast("decimal(38,18)"))
    rounded = F.round(number, 0)
    in_range = rounded.between(F.lit(_INT_MIN), F.lit(_INT_MAX))
    slow = F.when(in_range, rounded.cast("int")).otherwise(F.lit(default))
    return F.coalesce(as_int, slow)


def is_blank(col: Column) -> Column:
    """True when the text is not null but empty after trimming white space."""
    return col.isNotNull() & (F.length(strip_ws(col)) == 0)
