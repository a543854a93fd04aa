"""Column expressions that clean the raw register exports.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage code generation on the executors; no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Texts that register exports write in place of a missing value.
NULL_TEXTS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None"]

# ASCII digits and nothing else.
DIGITS = r"^[0-9]+\z"
# A whole number written as ASCII digits, optionally with a point and zeros.
PLAIN_WHOLE = r"^[0-9]+(\.0*)?$"
# A numeral with an exponent, such as 1e2; whole only if its value is.
EXPONENT_NUMERAL = r"^[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+$"
# ISO date, optionally followed by a space or T and a time of day.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
)
# Its most common form, with nothing around it.
PLAIN_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_NUMERAL_PARTS = r"^([0-9]+)(?:\.([0-9]*))?[eE]([+-]?[0-9]+)$"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only drops spaces)."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def null_text(c: Column) -> Column:
    """Null for null, blank or placeholder texts; otherwise the text unchanged."""
    blank = c.rlike(f"^{WHITESPACE_CLASS}*$")
    return F.when(c.isNull() | blank | c.isin(NULL_TEXTS), F.lit(None).cast("string")).otherwise(c)


def _scaled_numeral(t: Column) -> Column:
    """Exact value of a numeral with an exponent; null if it isn't whole or too large.

    The exponent moves the decimal point through the digits, which stay text, so no
    digit is lost to floating point.
    """
    fraction = F.regexp_extract(t, _NUMERAL_PARTS, 2)
    digits = F.concat(F.regexp_extract(t, _NUMERAL_PARTS, 1), fraction)
    moved = F.regexp_extract(t, _NUMERAL_PARTS, 3).try_cast("int") - F.length(fraction)
    # Twenty zeros behind any other digit exceed a long, however many more follow.
    longer = F.concat(digits, F.repeat(F.lit("0"), F.least(moved, F.lit(20))))
    kept = F.length(digits) + moved
    shorter = F.when(F.substr(digits, kept + 1).rlike("^0*$") & (kept > 0), F.left(digits, kept))
    return (
        F.when(digits.rlike("^0+$"), F.lit(0).cast("long"))
        .when(moved >= 0, longer.try_cast("long"))
        .otherwise(shorter.try_cast("long"))
    )


def whole_number(c: Column) -> Column:
    """Parse a product or category code to a long, or null when it is not whole.

    ``00123``, ``123.0`` and ``1e2`` are valid; ``1.5``, junk and blanks are not.
    """
    t = strip_whitespace(c)
    plain = F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("long")
    # Nearly all codes are digits alone, which need no cleaning.
    return (
        F.when(c.rlike(DIGITS), c.try_cast("long"))
        .when(t.rlike(PLAIN_WHOLE), plain)
        .when(t.rlike(EXPONENT_NUMERAL), _scaled_numeral(t))
    )


def token_is_valid(t: Column) -> Column:
    """True when a basket token (already split on white space) is a whole number."""
    return whole_number(t).isNotNull()


def formatted_timestamp(c: Column, date_format: str) -> Column:
    """Parse text of exactly one date format (a Spark datetime pattern) as
    ``timestamp_ntz``; null for other texts and impossible dates.

    The text is read as UTC, so daylight saving of the session's zone can't move it.
    """
    moment = F.try_to_timestamp(F.concat(strip_whitespace(c), F.lit(" Z")), F.lit(f"{date_format} X"))
    seconds = (F.unix_micros(moment).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def purchase_timestamp(c: Column, date_format: str | None = None) -> Column:
    """Parse the purchase date of a record as ``timestamp_ntz``.

    Accepts ``YYYY-MM-DD`` optionally followed by a space or ``T`` and
    ``HH:MM``, ``HH:MM:SS`` or ``HH:MM:SS.fraction``. Any other form, and
    impossible calendar values such as 2024-02-30, give null, unless the text
    has the additional ``date_format``.
    """
    t = strip_whitespace(c)
    spaced = F.regexp_replace(t, "T", " ")
    normalized = (
        F.when(F.length(spaced) == 10, F.concat(spaced, F.lit(" 00:00:00")))
        .when(F.length(spaced) == 16, F.concat(spaced, F.lit(":00")))
        .otherwise(spaced)
    )
    # The form of nearly all records needs no cleaning.
    iso = F.when(c.rlike(PLAIN_DATETIME), c.try_cast("timestamp_ntz")).when(
        t.rlike(ISO_DATETIME), normalized.try_cast("timestamp_ntz")
    )
    return iso if date_format is None else F.coalesce(iso, formatted_timestamp(c, date_format))


def split_tokens(c: Column) -> Column:
    """Split a product list at runs of Unicode white space."""
    return F.split(c, f"{WHITESPACE_CLASS}+")


def listed_numbers(c: Column) -> Column:
    """The whole numbers of a product list in order, as an array; other tokens are null.

    Nearly all lists are digits and spaces, which one check per list proves; their tokens
    are then cast at once. Only the tokens of other lists are parsed one by one.
    """
    plain = F.split(c, " ").try_cast("array<bigint>")
    return F.when(c.rlike("[^0-9 ]"), F.transform(split_tokens(c), whole_number)).otherwise(plain)
