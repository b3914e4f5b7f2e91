"""Column expressions shared by the jobs. All are built-in Spark expressions, so they run
inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated decimal numbers; each part is range-checked separately.
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c) -> Column:
    """Trim blanks and lower-case: the normal form of domains and categorical codes."""
    return F.lower(F.trim(col_(c)))


def norm_upper(c) -> Column:
    return F.upper(F.trim(col_(c)))


def ip_parts(c) -> Column:
    return F.split(F.trim(col_(c)), r"\.")


def is_valid_ipv4(c) -> Column:
    """True when the trimmed text is four decimal numbers 0..255; false for null."""
    t = F.trim(col_(c))
    parts = F.split(t, r"\.")
    in_range = F.lit(True)
    for i in range(4):
        in_range = in_range & (F.element_at(parts, i + 1).cast("int") <= 255)
    return F.coalesce(t.rlike(IPV4_PATTERN) & in_range, F.lit(False))


def ipv4_to_long(c) -> Column:
    """Numeric value of a valid IPv4 text (null when not valid)."""
    parts = F.split(F.trim(col_(c)), r"\.")
    num = (F.element_at(parts, 1).cast("bigint") * F.lit(16777216)
           + F.element_at(parts, 2).cast("bigint") * F.lit(65536)
           + F.element_at(parts, 3).cast("bigint") * F.lit(256)
           + F.element_at(parts, 4).cast("bigint"))
    return F.when(is_valid_ipv4(c), num)


def ms_to_ts(c) -> Column:
    return F.timestamp_millis(col_(c))


def ms_to_date(c) -> Column:
    """UTC calendar date of an epoch-millisecond value (the session runs in UTC)."""
    return F.to_date(F.timestamp_millis(col_(c)))


def ts_to_ms(c) -> Column:
    return F.unix_millis(col_(c))


def floor_to(c, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` that holds the value."""
    return F.floor(col_(c) / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)


def hour_key(c_ms) -> Column:
    """Reporting key ``yyyyMMddHH`` in UTC of an epoch-millisecond column."""
    return F.date_format(ms_to_ts(c_ms), "yyyyMMddHH")


def tokens(c, sep: str = ",", lower: bool = False) -> Column:
    """Split text on a literal separator, trim blanks from each token and drop empties."""
    import re as _re
    parts = F.split(col_(c), _re.escape(sep))
    cleaned = F.transform(parts, lambda t: F.lower(F.trim(t)) if lower else F.trim(t))
    return F.filter(cleaned, lambda t: t != F.lit(""))


def strip_trailing(c, sep: str = ",") -> Column:
    """Remove every trailing separator (a JVM split drops trailing empty fields)."""
    import re as _re
    return F.regexp_replace(col_(c), f"(?:{_re.escape(sep)})+$", "")


def is_decimal_text(c) -> Column:
    """A plain decimal number: optional sign, digits, optional fraction."""
    return col_(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def snake_case(name: str) -> str:
    """CamelCase metric names to snake_case. The unit acronyms stay one word:
    NumActiveNMs -> num_active_nms, AllocatedMB -> allocated_mb."""
    import re as _re
    s = name.replace("NMs", "Nms").replace("MB", "Mb")
    return _re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s).lower()


def normalize_event_time(c, fmt: str | None = "yyyy-MM-dd HH:mm:ss", empty_as_zero: bool = False) -> Column:
    """Epoch milliseconds from event-time text in ``fmt`` (``fmt=None``: a number of epoch
    seconds). Unparsable text gives null, or 0 for empty text when ``empty_as_zero``."""
    x = col_(c)
    if fmt is None:
        ms = (x.cast("bigint") * F.lit(1000))
    else:
        ms = F.unix_millis(F.try_to_timestamp(x.cast("string"), F.lit(fmt)))
    if empty_as_zero:
        ms = F.when(F.trim(x.cast("string")) == "", F.lit(0).cast("bigint")).otherwise(ms)
    return ms
