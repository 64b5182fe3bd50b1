"""Column helpers: text splitting, trimming, strict integer parsing, rendering, time.

All helpers build JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by a Java-style trim: every code point up to U+0020.
_TRIM_CLASS = "[\\x00-\\x20]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_words(line: Column | str) -> Column:
    """Split at every single space, dropping only the trailing empty tokens.

    ``""`` gives one empty token, a line of spaces gives none, and leading or
    doubled spaces give empty tokens, like Java's ``String.split(" ")``.
    """
    s = _c(line)
    # \z is the absolute end; Java's $ would also match before a final line terminator.
    stripped = F.regexp_replace(s, " +\\z", "")
    return (F.when((F.length(s) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def trim_field(s: Column | str) -> Column:
    """Strip all characters up to U+0020 at both ends (Spark's trim keeps tabs)."""
    return F.regexp_replace(_c(s), f"^{_TRIM_CLASS}+|{_TRIM_CLASS}+\\z", "")


def parse_long_strict(s: Column | str) -> Column:
    """An optional sign then ASCII digits, fitting a signed 64-bit integer; else null."""
    s = _c(s)
    return F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast("bigint"))


_LAST_MS = ((1 << 63) - 1) // 1000
# The calendar repeats every 400 years.
_CYCLE_MS = 146_097 * 86_400_000


def ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp (an instant; display follows the session zone).

    Null where the time lies outside the range of timestamps, about 290,000 years either way.
    """
    return F.when(_c(ms).between(-_LAST_MS, _LAST_MS), F.timestamp_millis(_c(ms)))


def ts_to_ms(ts: Column | str) -> Column:
    return F.unix_millis(_c(ts))


def _ntz_from_ms(ms: Column) -> Column:
    # A zone-free wall clock in UTC, so rendering does not depend on the session zone.
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def format_millis(ms: Column | str) -> Column:
    """Render epoch ms in UTC as ``yyyy-MM-dd HH:mm:ss.f``.

    The fraction is the milliseconds as three digits with trailing zeros cut,
    one digit always kept (``:01.0``, ``:18.43``), as ``java.sql.Timestamp`` prints.
    Any long has a rendering: years past 2369 are counted in whole cycles of 400 years.
    """
    ms = _c(ms)
    in_cycle = F.pmod(ms, F.lit(_CYCLE_MS))
    near = _ntz_from_ms(in_cycle)
    cycles = F.when(ms < 0, floor_div(ms + _CYCLE_MS, _CYCLE_MS) - 1).otherwise(floor_div(ms, _CYCLE_MS))  # the smallest long has none below
    year = F.year(near) + F.lit(400) * cycles
    base = F.when(ms.between(0, _CYCLE_MS - 1), F.date_format(_ntz_from_ms(in_cycle), "yyyy-MM-dd HH:mm:ss")).otherwise(
        F.concat(F.when(F.length(year.cast("string")) < 4, F.lpad(year.cast("string"), 4, "0")).otherwise(year.cast("string")),
                 F.date_format(near, "-MM-dd HH:mm:ss")))
    frac = F.regexp_replace(F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0"), "0{1,2}\\z", "")
    return F.concat(base, F.lit("."), frac)


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def format_event(user: Column | str, url: Column | str, ms: Column | str) -> Column:
    """``Event{userID='U', urls='X', timestamp=T}``; null fields print as ``null``."""
    return F.concat(
        F.lit("Event{userID='"), _text_or_null(_c(user)),
        F.lit("', urls='"), _text_or_null(_c(url)),
        F.lit("', timestamp="), _text_or_null(format_millis(ms)),
        F.lit("}"),
    )


def floor_div(x: Column | str, n: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    x = _c(x)
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n))


def window_floor(ms: Column | str, size: int, offset: int = 0) -> Column:
    """Start (epoch ms) of the aligned window of ``size`` holding ``ms``: start - offset is a multiple of size."""
    ms = _c(ms)
    return ms - F.pmod(ms - F.lit(offset), F.lit(size))
