"""Column cleaning rules shared by the three silver tables.

Each function maps a ``Column`` to a ``Column`` and is built only from Spark's
built-in expressions, so it stays inside whole-stage code generation.  The
rules follow how the source files are written:

* delimited text carries null-like tokens that must become nulls;
* text attributes are trimmed of every kind of white space;
* counts and years are whole numbers that may be written as ``12.0`` or
  ``1e3``; anything that is not a whole 64-bit number becomes null;
* measures are decimal numbers; ``NaN`` and other junk become null;
* flags are ``Y``/``N`` style words or whole numbers;
* dates are compact ``YYYYMMDD`` strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 exact strings that a delimited field is read as null for.  They are
# compared case-sensitively and before any trimming.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Words that a trimmed text attribute is read as null for.
NULL_WORDS = ("nan", "None")

# Flag spellings, compared after trimming and upper-casing.
TRUE_FLAGS = ("Y", "YES", "1")
FALSE_FLAGS = ("N", "NO", "0")

# Leading or trailing white space: every Unicode space character, tabs, line
# breaks and the information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# A decimal number: optional sign, digits with optional point and fraction
# (or a point and digits), optional exponent.
_DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"

# A measure: a decimal number, or inf / infinity in any case.
_MEASURE = r"^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity))$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The tokens as one array literal, so an expression is built in one call.
_NULL_TOKEN_ARRAY = "array(" + ", ".join(_sql_string(t) for t in NULL_TOKENS) + ")"


def null_tokens(c: Column | str) -> Column:
    """Null when the whole value is one of :data:`NULL_TOKENS`, else unchanged."""
    c = _col(c)
    return F.when(~F.array_contains(F.expr(_NULL_TOKEN_ARRAY), c), c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c: Column | str) -> Column:
    """Trim, then turn exactly ``nan`` and ``None`` into null.

    A value of only white space becomes the empty string, not null.
    """
    t = strip_space(c)
    return F.when(~t.isin(*NULL_WORDS), t)


def upper_key(c: Column | str) -> Column:
    """Upper-case with full Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(_col(c))


def _is_whole(t: Column) -> Column:
    """Whether a decimal literal denotes a whole number, decided on its digits.

    With mantissa digits ``d`` (integer and fraction digits together), ``f``
    fraction digits and exponent ``e``, the value is ``d * 10**(e - f)``.
    Stripping the ``z`` trailing zeros of ``d`` leaves it whole exactly when
    nothing is left or ``e - f + z >= 0``.  No rounding is involved.
    """
    parts = r"^[+-]?(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$"
    int_digits = F.regexp_extract(t, parts, 1)
    frac_digits = F.regexp_extract(t, parts, 2)
    exponent = F.regexp_extract(t, parts, 3)
    digits = F.concat(int_digits, frac_digits)
    stripped = F.regexp_replace(digits, "0+$", "")
    zeros = F.length(digits) - F.length(stripped)
    exp = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    return (stripped == "") | ((exp - F.length(frac_digits) + zeros) >= 0)


def to_int64(c: Column | str) -> Column:
    """Whole decimal numbers to BIGINT; everything else to null.

    ``'12'``, ``' 12 '``, ``'12.0'``, ``'1e3'``, ``'+5'`` and ``'007'`` are
    accepted.  ``'12.5'``, ``'inf'``, ``'1,000'`` and values beyond 64 bits
    give null.  Wholeness is decided on the digits and the value goes
    through an exact decimal, so values above 2**53 stay intact.
    """
    t = strip_space(c)
    # Plain integers (the common case) cast directly; only the rest are
    # checked digit by digit.
    plain = t.try_cast("bigint")
    zero = t.rlike(r"^[+-]?[0.]+(?:[eE].*)?$")  # whatever its exponent
    value = F.when(zero, F.lit(0)).otherwise(t.try_cast("decimal(38,0)").try_cast("bigint"))
    return F.coalesce(plain, F.when(t.rlike(_DECIMAL) & _is_whole(t), value))


def to_double(c: Column | str) -> Column:
    """Decimal numbers (and inf / infinity) to DOUBLE; junk and NaN to null."""
    t = strip_space(c)
    return F.when(t.rlike(_MEASURE), t.try_cast("double"))


def to_flag(c: Column | str) -> Column:
    """Y/YES/1 to 1, N/NO/0 to 0, other whole numbers through :func:`to_int64`."""
    u = F.upper(strip_space(c))
    return (
        F.when(u.isin(*TRUE_FLAGS), F.lit(1).cast("bigint"))
        .when(u.isin(*FALSE_FLAGS), F.lit(0).cast("bigint"))
        .otherwise(to_int64(u))
    )


def compact_date(c: Column | str) -> Column:
    """Exactly eight digits forming a valid ``YYYYMMDD`` date, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def unquote_field(x: Column) -> Column:
    """A field without its enclosing double quotes, inner ``""`` undoubled.

    Fields that do not start with a quote are returned unchanged.
    """
    inner = x.substr(F.lit(2), F.length(x) - 2)
    return F.when(x.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)
