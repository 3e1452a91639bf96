"""String expressions for cleaning, screening and keying records.

These are column expressions, evaluated inside Spark's generated code. Where
the intended behaviour differs from the Spark function of the same name the
difference is spelled out:

* padding never truncates, and an empty pad means a space;
* substrings are 0-based and end-exclusive, negative bounds count from the
  end, and a null string gives "";
* concatenation keeps the slot of a null element as an empty string;
* comparisons rank null below every string, and ``contains`` is false on null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.presence import is_present


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def default_string(value, default: str) -> Column:
    """``value`` when present, else ``default`` (missing values as well as nulls)."""
    v = _c(value)
    return F.when(is_present(v), v).otherwise(F.lit(default))


def replace_all(value, pattern: str, replacement: str) -> Column:
    """Regular-expression replace; a null argument leaves the value unchanged."""
    v = _c(value)
    return F.coalesce(F.regexp_replace(v, pattern, replacement), v)


def substring0(value, start: int, end: int | None = None) -> Column:
    """0-based, end-exclusive substring; negative bounds count from the end; null gives ""."""
    v = _c(value)
    n = F.length(v)

    def bound(b):
        b = F.lit(b)
        return F.greatest(F.lit(0), F.least(n, F.when(b < 0, n + b).otherwise(b)))

    lo = bound(start)
    hi = n if end is None else bound(end)
    return F.coalesce(
        F.when(hi > lo, v.substr(lo + 1, hi - lo)).otherwise(F.lit("")),
        F.lit(""),
    )


def pad_left(value, width: int, pad: str = " ") -> Column:
    """Left-pad to ``width`` without ever truncating a longer value."""
    v = _c(value)
    pad = pad or " "
    return F.when(F.length(v) >= width, v).otherwise(F.lpad(v, width, pad))


def pad_right(value, width: int, pad: str = " ") -> Column:
    """Right-pad to ``width`` without ever truncating a longer value."""
    v = _c(value)
    pad = pad or " "
    return F.when(F.length(v) >= width, v).otherwise(F.rpad(v, width, pad))


def fixed_width_number(value, width: int) -> Column:
    """Decimal digits of a number, zero-prefixed to ``width``; fails when it does not fit."""
    text = _c(value).cast("string")
    return F.when(
        F.length(text) > width,
        F.raise_error(F.concat(F.lit(f"value too wide for {width} digits: "), text)),
    ).otherwise(F.lpad(text, width, "0"))


def concat_keep_nulls(values: list, sep: str = "") -> Column:
    """Join values with ``sep``; a null value contributes an empty string and keeps its slot."""
    return F.array_join(F.array(*[_c(v).cast("string") for v in values]), sep, "")


def contains_or_false(value, sub: str) -> Column:
    """Substring test that is false on a null value."""
    return F.coalesce(_c(value).contains(F.lit(sub)), F.lit(False))


def greater_nulls_low(a, b) -> Column:
    """``a > b`` in binary string order with null ranked below every string."""
    a, b = _c(a), _c(b)
    return F.coalesce(a > b, a.isNotNull() & b.isNull())


def less_nulls_low(a, b) -> Column:
    """``a < b`` in binary string order with null ranked below every string."""
    a, b = _c(a), _c(b)
    return F.coalesce(a < b, a.isNull() & b.isNotNull())


def md5_upper(value, charset: str = "UTF-8") -> Column:
    """32 upper-case hexadecimal digits of the MD5 of the encoded string."""
    return F.upper(F.md5(F.encode(_c(value), charset)))


def epoch_millis_utc(ts) -> Column:
    """Milliseconds since 1970-01-01 00:00 of a zone-less timestamp read as UTC."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(ts))


def time_key(millis, sequence, node: int) -> Column:
    """UUID-shaped key from time, sequence and node.

    Groups, all lower-case hex: millis bits 0-31; bits 32-47; 0x1000 plus
    bits 48-59; the sequence; the 48-bit node. Low time bits come first, so
    keys do not sort by time.
    """
    m = _c(millis)
    low = m.bitwiseAND(F.lit(0xFFFFFFFF))
    mid = F.shiftright(m, 32).bitwiseAND(F.lit(0xFFFF))
    high = F.lit(0x1000) + F.shiftright(m, 48).bitwiseAND(F.lit(0xFFF))
    return F.format_string(
        "%08x-%04x-%04x-%04x-%012x", low, mid, high, _c(sequence), F.lit(node).cast("bigint")
    )
