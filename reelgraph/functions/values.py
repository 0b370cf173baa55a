"""Column expressions for the value rules of the film dumps.

Every function here takes and returns a ``Column`` built only from Spark SQL
built-ins, so the conversions run inside whole-stage code generation (or, for
the higher-order array functions, at least inside the JVM) and never pull a
row into Python.

The dumps mark a missing value with the two characters ``\\N``. A conversion
that cannot be made fails the Spark job with a message naming the bad text,
because a silently nulled key or number would corrupt the graph.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker for a missing value in the dumps: a backslash followed by N.
MISSING = "\\N"

# Integer text: optional sign, then ASCII digits only (no padding, no point).
INT_TEXT = r"\A[+-]?[0-9]+\z"
# Float text accepted by the validity checks: sign, digits, optional fraction.
FLOAT_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Rating text in the feed: digits, a point and digits.
RATING_TEXT = r"\A[0-9]+\.[0-9]+\z"
# Vote count text in the feed: ASCII digits.
VOTES_TEXT = r"\A[0-9]+\z"

# Id offsets of the shared 64-bit node id space.
MOVIE_PREFIX, MOVIE_OFFSET = "tt", 100_000_000
PERSON_PREFIX, PERSON_OFFSET = "nm", 200_000_000

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Text with ``\\N`` turned into null."""
    return F.nullif(_col(c), F.lit(MISSING))


def is_missing(c: Column | str) -> Column:
    """True for null or ``\\N``."""
    return missing_to_null(c).isNull()


def to_text(c: Column | str) -> Column:
    """String rule: the text unchanged, null when missing."""
    return missing_to_null(c)


def to_bool(c: Column | str) -> Column:
    """Boolean rule: true only for exactly ``1``, false for any other text."""
    return missing_to_null(c) == F.lit("1")


def is_int_text(c: Column | str) -> Column:
    """True when the text is a sign and digits that fit a 32-bit integer."""
    v = _col(c)
    return v.rlike(INT_TEXT) & v.try_cast("int").isNotNull()


def is_float_text(c: Column | str) -> Column:
    """True when the text is a sign, digits and an optional fraction."""
    return _col(c).rlike(FLOAT_TEXT)


def to_int(c: Column | str) -> Column:
    """Integer rule: missing gives null; anything but a sign and ASCII digits
    within 32-bit range fails the job."""
    v = missing_to_null(c)
    return (
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(v.rlike(INT_TEXT) & v.try_cast("int").isNotNull(), v.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("not an integer: "), v)).cast("int"))
    )


def to_float(c: Column | str) -> Column:
    """Float rule: 32-bit float of the text; missing gives null, text that is
    not a number fails the job."""
    v = missing_to_null(c)
    return (
        F.when(v.isNull(), F.lit(None).cast("float"))
        .when(v.try_cast("float").isNotNull(), v.try_cast("float"))
        .otherwise(F.raise_error(F.concat(F.lit("not a number: "), v)).cast("float"))
    )


def strip_first(c: Column | str, prefix: str) -> Column:
    """The text with only the first occurrence of ``prefix`` removed."""
    return F.regexp_replace(_col(c), r"\A(.*?)" + prefix, "$1")


def key_ok(c: Column | str, prefix: str) -> Column:
    """True when the key yields an integer once its first prefix is removed."""
    digits = strip_first(c, prefix)
    return F.coalesce(digits.rlike(INT_TEXT) & digits.try_cast("bigint").isNotNull(), F.lit(False))


def try_prefixed_id(c: Column | str, prefix: str, offset: int) -> Column:
    """Node id of a key, or null when the key is malformed."""
    digits = strip_first(c, prefix)
    return F.when(digits.rlike(INT_TEXT), digits.try_cast("bigint") + F.lit(offset))


def prefixed_id(c: Column | str, prefix: str, offset: int) -> Column:
    """Key rule: remove the first occurrence of ``prefix``, read a signed
    integer and add ``offset``. Leading zeros vanish, so ``tt1`` and
    ``tt0000001`` share an id. A null or non-numeric key fails the job."""
    v = _col(c)
    return F.coalesce(
        try_prefixed_id(v, prefix, offset),
        F.raise_error(F.concat(F.lit("bad key: "), F.coalesce(v, F.lit("null")))).cast("bigint"),
    )


def movie_id(c: Column | str) -> Column:
    """Movie node id of a title key (``tt`` + digits, plus 100,000,000)."""
    return prefixed_id(c, MOVIE_PREFIX, MOVIE_OFFSET)


def person_id(c: Column | str) -> Column:
    """Person node id of a person key (``nm`` + digits, plus 200,000,000)."""
    return prefixed_id(c, PERSON_PREFIX, PERSON_OFFSET)


def java_string_hash(c: Column | str) -> Column:
    """Java ``String.hashCode`` of the text, widened to 64 bits; null stays null.

    Nodes keyed this way (genres, professions) get the same id wherever the
    name appears, so relationships can point at them without a join.

    h = 31 * h + unit over the UTF-16 units of the text, kept in unsigned 32
    bits with ``pmod`` (ANSI mode forbids overflow) and made signed at the end.
    A character beyond the Basic Multilingual Plane counts as its two surrogate
    units: high 0xD800 + ((c - 0x10000) >> 10), low 0xDC00 + (c & 0x3FF).
    """
    v = _col(c)
    return F.when(v.isNotNull(), _java_hash_expr(v))


def _java_hash_expr(v: Column) -> Column:
    units = F.transform(F.split(v, ""), lambda ch: F.ascii(ch).cast("bigint"))

    def step(h: Column, cp: Column) -> Column:
        bmp = F.pmod(h * 31 + cp, F.lit(_TWO_32))
        high = F.lit(0xD800 - (0x10000 >> 10)) + F.shiftright(cp, 10)
        low = F.lit(0xDC00) + cp.bitwiseAND(F.lit(0x3FF))
        pair = F.pmod(F.pmod(h * 31 + high, F.lit(_TWO_32)) * 31 + low, F.lit(_TWO_32))
        return F.when(cp < 0x10000, bmp).otherwise(pair)

    unsigned = F.aggregate(units, F.lit(0).cast("bigint"), step)
    return F.when(unsigned >= _TWO_31, unsigned - F.lit(_TWO_32)).otherwise(unsigned)


def split_list(c: Column | str) -> Column:
    """List rule: split on commas, drop trailing empty items, then items equal
    to ``\\N``, then trim characters up to U+0020 from each item. Order and
    repeats are kept; missing gives null, a text of only commas an empty list."""
    v = missing_to_null(c)
    items = F.split(F.regexp_replace(v, r",+\z", ""), ",")
    kept = F.filter(items, lambda x: x != F.lit(MISSING))
    trimmed = F.transform(kept, lambda x: F.regexp_replace(x, r"\A[\x00-\x20]+|[\x00-\x20]+\z", ""))
    return (
        F.when(v.isNull(), F.lit(None).cast("array<string>"))
        .when(v.rlike(r"\A,+\z"), F.array().cast("array<string>"))
        .otherwise(trimmed)
    )


def json_string_list(c: Column | str) -> Column:
    """A JSON array of strings parsed properly: escapes resolved, commas inside
    names kept. Missing, or text that is not a JSON array of strings (an
    element that is a number, object or null included), gives null."""
    v = missing_to_null(c)
    # The parser stops at the end of the first value; inside an object it also sees what follows.
    kind = F.schema_of_variant(F.try_parse_json(F.concat(F.lit('{"v":'), v, F.lit("}"))))
    items = F.from_json(v, "array<string>")
    return F.when(kind.isin("OBJECT<v: ARRAY<STRING>>", "OBJECT<v: ARRAY<VOID>>") & ~F.exists(items, lambda x: x.isNull()), items)


def flatten_list(c: Column | str, strip_json_marks: bool = True) -> Column:
    """A list as the single text field of a bulk-import file.

    Elements are joined by ``|`` with null elements printed as ``null``. With
    ``strip_json_marks`` the fragments left by comma-splitting a JSON array are
    patched: every ``["`` and ``"]`` is removed and ``"|"`` becomes ``|``. A null
    or empty list gives the empty string. A ``|`` inside an element is not
    escaped."""
    joined = F.coalesce(F.array_join(_col(c).cast("array<string>"), "|", "null"), F.lit(""))
    if strip_json_marks:
        joined = F.replace(F.replace(F.replace(joined, F.lit('["'), F.lit("")), F.lit('"]'), F.lit("")),
                           F.lit('"|"'), F.lit("|"))
    return joined


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
