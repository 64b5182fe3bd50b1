"""Column helpers against plain-Python models, over generated odd strings.

The strings are made up for the test: spaces, tabs, carriage returns,
control characters, signs, huge numbers and non-ASCII letters.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.functions.columns import format_millis, parse_long_strict, split_words, trim_field

ALPHABET = [" ", " ", "  ", "\t", "\r", "\x01", "\x1f", "a", "B", "ä", "語", ",", "+", "-", "0", "7", "9", "x"]


def _strings(n=400, seed=5):
    rnd = random.Random(seed)
    out = ["", " ", "   ", "a", " a", "a ", "a  b", "\ta\t", "9223372036854775807", "9223372036854775808",
           "-9223372036854775808", "+12", "--1", "1.7E+12", "0012", " 5 "]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12))))
    return out


def java_split_space(s: str) -> list[str]:
    parts = s.split(" ")
    while parts and parts[-1] == "" and len(parts) > (1 if s == "" else 0):
        parts.pop()
    return parts if s != "" else [""]


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def strict_long(s: str):
    body = s[1:] if s[:1] in "+-" and s else s
    if not body or not body.isascii() or not body.isdigit():
        return None
    v = int(s)
    return v if -(1 << 63) <= v < (1 << 63) else None


def test_split_trim_parse(spark):
    data = _strings()
    df = spark.createDataFrame([(i, s) for i, s in enumerate(data)], "i long, s string")
    got = df.select("i", split_words("s").alias("w"), trim_field("s").alias("t"),
                    parse_long_strict(trim_field("s")).alias("n")).collect()
    for r in got:
        s = data[r.i]
        assert r.w == java_split_space(s), repr(s)
        assert r.t == java_trim(s), repr(s)
        assert r.n == strict_long(java_trim(s)), repr(s)


def test_format_millis_like_timestamp_printing(spark):
    values = [0, 1000, 1001, 1010, 1100, 18430, -1, -1500, 1748736730372, 1748736730000, 1748736730300]
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = [r.t for r in df.select(format_millis("ms").alias("t")).collect()]
    for v, t in zip(values, got):
        when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
        frac = f"{when.microsecond // 1000:03d}".rstrip("0") or "0"
        assert t == when.strftime("%Y-%m-%d %H:%M:%S") + "." + frac


def test_split_words_drops_trailing_only(spark):
    df = spark.createDataFrame([("  a b  ",)], "s string")
    assert df.select(split_words("s")).first()[0] == ["", "", "a", "b"]
    assert df.select(F.size(split_words(F.lit("   ")))).first()[0] == 0


def test_every_long_renders_as_a_time(spark):
    from tidemark.functions.columns import format_millis, ms_to_ts
    known = {1000: "1970-01-01 00:00:01.0", -1: "1969-12-31 23:59:59.999", 253402300800000: "10000-01-01 00:00:00.0",
             (1 << 63) - 1: "292278994-08-17 07:12:55.807"}
    df = spark.createDataFrame([(k,) for k in [*known, -(1 << 63)]], "ms bigint")
    got = {r.ms: (r.text, r.late) for r in df.select("ms", format_millis("ms").alias("text"), ms_to_ts("ms").isNull().alias("late")).collect()}
    assert {k: got[k][0] for k in known} == known
    assert got[(1 << 63) - 1][1] and got[-(1 << 63)][1] and not got[1000][1]
