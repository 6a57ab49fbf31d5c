"""Strict, JVM-side parsers for fields of raw export lines.

Every parser here is a plain Column expression built from Spark's own
functions, so parsing runs inside whole-stage code generation and never
ships a row to Python. A field that does not match its format becomes
null; callers decide whether that nulls one field or rejects the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits: a whole number as the export files write ids.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optional minus, at most 16 whole digits, optional point with one or two
# digits: money to the cent, as the export files write amounts.
AMOUNT_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?$"
# Optional minus, digits, optional point with digits: a plain decimal number.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# Two-digit day, two-digit month, four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
DIGITS_PATTERN = r"^[0-9]+$"

# One field of a line and the separator after it: a quoted field that may hold
# separators and doubled quotes, or anything up to the next separator. A quote
# elsewhere in a field is part of its text. The quantifiers are possessive:
# giving back characters never helps and only costs time.
QUOTED_FIELD = '("[^"]*+(?:""[^"]*+)*+"|[^;]*+);'

MONEY_TYPE = "decimal(18,2)"
# Digits before the point that the widest decimal with cents can hold.
MOST_WHOLE_DIGITS = 36
WHOLE_UNITS_TYPE = "decimal(10,0)"
# The largest whole-unit amount: ten digits.
WHOLE_UNITS_LIMIT = 10**10


def strip_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - F.lit(1))).otherwise(c)


def split_plain(c: Column) -> Column:
    """Split at every ';' with no quote handling; trailing empty fields kept."""
    return F.split(c, ";", -1)


def unquote(c: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes.

    Plain string functions, no regular expressions: this runs once per
    field of every line.
    """
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    inner = c.substr(F.lit(2), F.length(c) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def _quoted_fields(c: Column) -> Column:
    return F.regexp_extract_all(F.concat(c, F.lit(";")), F.lit(QUOTED_FIELD), F.lit(1))


def split_quoted(c: Column) -> Column:
    """Split a ';'-separated line honouring '"' quoting; fields come unquoted."""
    return F.transform(_quoted_fields(c), unquote)


def split_quoted_raw(c: Column) -> Column:
    """Split at separators outside quotes, leaving fields quoted.

    Lines without any quote take the plain split, which gives the same
    fields at a fraction of the cost of the quote-aware pattern.

    Pair with ``quoted_field`` to unquote only the fields a job reads; this
    keeps the whole projection inside whole-stage code generation (a
    higher-order ``transform`` over all fields would not be).
    """
    return F.when(F.instr(c, '"') > 0, _quoted_fields(c)).otherwise(F.split(c, ";", -1))


def first_field_is(c: Column, name: str) -> Column:
    """True when the first quote-aware field, unquoted and trimmed, equals ``name``.

    Decided on the text itself so that filtering header lines never needs
    the split.
    """
    return c.rlike(f'^( *{name} *|" *{name} *")(;|$)')


def quoted_field(fields: Column, i: int) -> Column:
    """Field i of a raw quote-aware split, unquoted; null when the line is shorter."""
    return unquote(F.get(fields, i))


def field(fields: Column, i: int) -> Column:
    """Field i (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, i)


def is_blank(c: Column) -> Column:
    return F.trim(c) == ""


def parse_long(c: Column) -> Column:
    """A whole number that fits 64 bits, surrounding spaces allowed; else null."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_amount(c: Column, whole_digits: int = 16) -> Column:
    """Money to the cent written as a plain decimal (see AMOUNT_PATTERN); else null.

    Decimal commas, thousands separators, currency signs and words such as
    n/d are rejected rather than misread. ``whole_digits`` bounds the digits
    before the point (16 fits decimal(18,2)). Above 16, up to 36, leading
    zeros do not count.
    """
    t = F.trim(c)
    if whole_digits == 16:
        return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(MONEY_TYPE))
    pattern = rf"^-?0*[0-9]{{1,{whole_digits}}}(\.[0-9]{{1,2}})?$"
    return F.when(t.rlike(pattern), t.try_cast(f"decimal({whole_digits + 2},2)"))


def parse_number(c: Column) -> Column:
    """A double written as a plain decimal number (no spaces, no comma); else null."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_day_first_date(c: Column) -> Column:
    """An existing date written exactly as dd/MM/yyyy; else null."""
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def is_digits(c: Column) -> Column:
    return c.rlike(DIGITS_PATTERN)


def whole_units(amount: Column) -> Column:
    """Round money half away from zero to whole units, null past ten digits.

    This is the behaviour of a decimal(10,0) column: 100.50 gives 101,
    100.49 gives 100, -0.50 gives -1, and 12345678901 does not fit.
    """
    rounded = F.round(amount, 0)
    return F.when(F.abs(rounded) < F.lit(WHOLE_UNITS_LIMIT), rounded.cast(WHOLE_UNITS_TYPE))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)
