"""Text rules shared by cleaning and search: missing-value tokens, numbers, stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a loader writes for "no value": the empty string, pandas' NaN as text,
# and the extended-JSON form of a NaN double. Compared whole after trimming spaces.
MISSING_TOKENS = ("", "NaN", '{"$numberDouble": "NaN"}')

# Characters Python's str.strip() removes by default (str.isspace), listed as a
# regular-expression class: tab to carriage return, the four information
# separators, space, next line, no-break space, ogham space, the en quad to
# hair space range, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
PY_WHITESPACE_CLASS = (
    "[\\x09-\\x0D\\x1C-\\x1F\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Characters Python's str.isdigit() accepts: Unicode decimal digits plus the
# superscript, subscript and circled digits that carry a digit value.
PY_DIGIT_CLASS = (
    "[\\p{Nd}\\xB2\\xB3\\xB9\\u2070\\u2074-\\u2079\\u2080-\\u2089"
    "\\u2460-\\u2468\\u24EA]"
)

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """True when the text, trimmed of spaces, is one of the missing-value tokens."""
    return F.trim(col_of(c)).isin(*tokens)


def nullify_token(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """The text unchanged, or null when it is a missing-value token."""
    c = col_of(c)
    return F.when(~is_missing_token(c, tokens), c)


def nullify_nan(c: str | Column) -> Column:
    """A double unchanged, or null when it is NaN."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def normalize_category(c: str | Column) -> Column:
    """Trim spaces and upper-case with full Unicode mapping ('ß' becomes 'SS')."""
    return F.upper(F.trim(col_of(c)))


def ascii_digits_to_long(c: str | Column) -> Column:
    """A bigint when the text is ASCII digits that fit 64 bits, else null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def signed_id_to_long(c: str | Column) -> Column:
    """Parse an id typed by a user: spaces trimmed, optional sign, ASCII digits.

    Leading zeros are allowed; anything else, or a value outside 64 bits, is null.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def strip_point_zero(c: str | Column) -> Column:
    """Remove one trailing '.0', the mark of a number read as a float."""
    return F.regexp_replace(col_of(c), r"\.0\z", "")


def digits_to_int(c: str | Column) -> Column:
    """An int when the text is ASCII digits that fit 32 bits, else null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def decimal_to_double(c: str | Column) -> Column:
    """A finite double when the text is a plain decimal number, else null ('NaN' is null)."""
    c = col_of(c)
    v = c.try_cast("double")
    return F.when(c.rlike(_DECIMAL) & (F.abs(v) < F.lit(float("inf"))), v)


def py_strip(c: str | Column) -> Column:
    """Remove surrounding white space the way Python's str.strip() does."""
    cls = PY_WHITESPACE_CLASS
    return F.regexp_replace(col_of(c), f"^{cls}+|{cls}+$", "")


def search_term(c: str | Column) -> Column:
    """Normalise a typed search: strip white space, then upper-case."""
    return F.upper(py_strip(c))


def is_py_digits(c: str | Column) -> Column:
    """True when the text is non-empty and every character is a digit, as str.isdigit()."""
    return col_of(c).rlike(f"^{PY_DIGIT_CLASS}+\\z")


def integral_text(c: str | Column) -> Column:
    """Digit text of a double that holds an integer (11201.0 gives '11201').

    A value with a fraction keeps its shortest decimal text, written without an
    exponent unless it is closer to 0 than 1e-20; NaN and null give null.
    """
    c = col_of(c)
    shortest = c.cast("string")
    # Doubles over 1e7 have at most nine decimals, those under 1 no digits before the point.
    plain = F.when(F.abs(c) < 1, shortest.try_cast("decimal(38,37)").cast("string")).otherwise(
        shortest.try_cast("decimal(38,12)").cast("string")
    )
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
        .when((c == F.floor(c)) & (F.abs(c) < 9.2e18), c.cast("bigint").cast("string"))
        .when(F.abs(c) >= 9.2e18, F.format_string("%.0f", c))
        .when(shortest.contains("E") & F.abs(c).between(1e-20, 9.2e18), F.regexp_replace(plain, "0+$", ""))
        .otherwise(shortest)
    )
