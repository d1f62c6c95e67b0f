"""Canonical JSON (RFC 8785) and content digests.

The digest of a row is the SHA-256 of the canonical JSON of an object holding
its columns, so key order and number spelling (``22`` and ``22.0``) never make
a row look changed.

Spark's ``to_json`` of a VARIANT already sorts object keys, prints no white
space, leaves non-ASCII text unescaped and prints parsed decimals without
trailing zeros, which is the canonical form for almost every document. It
differs in four places, handled here:

* control characters are escaped with upper-case hex (fixed by
  :func:`_lower_hex_escapes`);
* values held as DOUBLE print in Java's style (``100.0``, ``1.0E-7``);
* integers beyond 2**53 and decimals with more than 15 significant digits
  print exactly, where the canonical form prints the nearest double;
* keys with characters outside the Basic Multilingual Plane sort by UTF-8
  bytes rather than UTF-16 units.

Documents that may hit the last three are recognised by a pattern over their
text and re-serialised by a small Arrow-batched Python helper; all other rows
pass the helper a NULL and stay on the JVM path. Plain DOUBLE columns are
formatted on the JVM by :func:`number_json`.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Numbers that may print differently from the canonical form: in exponent form or
# ending in ".0" (both mean a DOUBLE), with 16 digits or 17 digits and points (more
# than a double keeps), or below 1e-6 and written out with their zeros. A number inside
# printed JSON follows a colon, comma or bracket, so hex digits in strings don't match.
_UNUSUAL_NUMBER = (
    r"[:,\[]-?[0-9](?:[0-9]*+(?:\.[0-9]*+)?+(?:[Ee]|(?<=\.0)|(?<=[0-9.]{17})|(?<=[0-9]{16}))|\.0{6})"
)
_BEYOND_BMP = r"[\x{10000}-\x{10FFFF}]"

# Control characters Jackson escapes with upper-case hex digits.
_UPPER_HEX_CONTROLS = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]


def _lower_hex_escapes(text: Column) -> Column:
    fixed = text
    for code in _UPPER_HEX_CONTROLS:
        fixed = F.regexp_replace(
            fixed, r"(?<!\\)((?:\\\\)*)\\u" + code, "$1\\\\u" + code.lower()
        )
    return F.when(F.contains(text, F.lit("\\u00")), fixed).otherwise(text)


def _es_number(x: float) -> str:
    """ECMAScript Number-to-String of a finite double (the canonical number form)."""
    if x == 0:
        return "0"
    sign = "-" if x < 0 else ""
    mantissa, _, exp = repr(abs(x)).partition("e")
    e = int(exp) if exp else 0
    ip, _, fp = mantissa.partition(".")
    digits = (ip + fp).lstrip("0").rstrip("0")
    if ip != "0":
        n = len(ip) + e
    else:
        n = e - (len(fp) - len(fp.lstrip("0")))
    k = len(digits)
    if k <= n <= 21:
        s = digits + "0" * (n - k)
    elif 0 < n <= 21:
        s = digits[:n] + "." + digits[n:]
    elif -6 < n <= 0:
        s = "0." + "0" * (-n) + digits
    else:
        p = n - 1
        s = digits[0] + ("." + digits[1:] if k > 1 else "") + "e" + ("+" if p >= 0 else "-") + str(abs(p))
    return sign + s


def canonical_value(value) -> str:
    """RFC 8785 text of a parsed JSON value (Python objects from ``json.loads``)."""
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, (int, float)):
        x = float(value)
        if math.isinf(x) or math.isnan(x):
            raise ValueError("non-finite number has no canonical JSON form")
        return _es_number(x)
    if isinstance(value, list):
        return "[" + ",".join(canonical_value(v) for v in value) + "]"
    items = sorted(value.items(), key=lambda kv: kv[0].encode("utf-16-be"))
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + canonical_value(v) for k, v in items) + "}"


def _needs_helper(text: Column) -> Column:
    """Whether JSON ``text`` may differ from its canonical form. A false alarm, such as
    a match inside a string or a number on its own, only costs a call of the helper."""
    return text.rlike(_UNUSUAL_NUMBER) | text.rlike(_BEYOND_BMP) | F.substring(text, 1, 1).rlike("[0-9-]")


@pandas_udf(StringType())
def _canonical_text_helper(texts: pd.Series) -> pd.Series:
    def one(t):
        if t is None:
            return None
        try:
            return canonical_value(json.loads(t))
        except ValueError:
            return None

    return texts.map(one)


def canonical_json(v: Column) -> Column:
    """RFC 8785 canonical text of a VARIANT value; SQL NULL stays NULL.

    For large values prefer :func:`with_canonical_json`, which prints each
    value once.
    """
    text = _lower_hex_escapes(F.to_json(v))
    hard = _needs_helper(text)
    helped = _canonical_text_helper(F.when(hard, text))
    return F.when(hard, helped).otherwise(text)


def with_canonical_json(df: DataFrame, value: Column, out_col: str) -> DataFrame:
    """Add ``out_col``, the canonical JSON text of the VARIANT ``value``.

    The value is printed once; only rows whose text may differ from the
    canonical form reach the Python helper, all others pass it a NULL.
    """
    return with_canonical_text(df, F.to_json(value), out_col)


def with_canonical_text(df: DataFrame, json_text: Column, out_col: str) -> DataFrame:
    """Add ``out_col``, the canonical form of ``json_text``: JSON printed by
    Spark with object keys already in sorted order (``to_json`` of a VARIANT,
    or of a map whose entries are sorted by key)."""
    from chargelake.functions.jsonvalue import compute_once

    staged = compute_once(df, _cj_text=_lower_hex_escapes(json_text))
    staged = compute_once(staged, _cj_hard=_needs_helper(F.col("_cj_text")))
    hard = F.col("_cj_hard")
    text = F.col("_cj_text")
    out = F.when(hard, _canonical_text_helper(F.when(hard, text))).otherwise(text)
    return staged.withColumn(out_col, out).drop("_cj_text", "_cj_hard")


def json_string(s: Column) -> Column:
    """A STRING column as a canonical JSON string literal, or ``null``."""
    quoted = F.to_json(F.array(s))
    inner = F.regexp_extract(quoted, r"^\[(.*)\]$", 1)
    return F.when(s.isNull(), F.lit("null")).otherwise(_lower_hex_escapes(inner))


def _let(value: Column, body) -> Column:
    """Evaluate ``body`` on ``value`` computed once (binds it to a lambda variable)."""
    return F.element_at(F.transform(F.array(value), body), 1)


_JAVA_DOUBLE = r"^([0-9]+)\.([0-9]+)(?:E(-?[0-9]+))?$"
_SCI = r"^([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"


def _java_digits(a: Column) -> Column:
    """struct(digits, n) from Java's text of the positive double ``a``, where
    value = 0.digits * 10**n and digits has no leading or trailing zeros."""

    def body(j):
        ip = F.regexp_extract(j, _JAVA_DOUBLE, 1)
        fp = F.regexp_extract(j, _JAVA_DOUBLE, 2)
        ex = F.coalesce(F.regexp_extract(j, _JAVA_DOUBLE, 3).try_cast("int"), F.lit(0))
        lead = F.length(fp) - F.length(F.regexp_replace(fp, r"^0+", ""))
        return F.struct(
            F.regexp_replace(F.concat(ip, fp), r"^0+|0+$", "").alias("digits"),
            F.when(ip != "0", F.length(ip) + ex).otherwise(ex - lead).alias("n"),
        )

    return _let(a.cast("string"), body)


def _sci_digits(sci: Column) -> Column:
    """struct(digits, n) from ``%e`` text such as ``5.42e+00``."""
    return F.struct(
        F.regexp_replace(
            F.concat(F.regexp_extract(sci, _SCI, 1), F.regexp_extract(sci, _SCI, 2)), r"0+$", ""
        ).alias("digits"),
        (F.regexp_extract(sci, _SCI, 3).try_cast("int") + 1).alias("n"),
    )


def _sci_format(digits_after_point: Column) -> Column:
    return F.concat(F.lit("%."), digits_after_point.cast("string"), F.lit("e"))


def _shortest_digits(a: Column) -> Column:
    """struct(digits, n) of the shortest text that reads back as the positive
    double ``a``.

    Java's own text is kept unless its rounding to one digit fewer also reads
    back as ``a`` (Java 17 sometimes prints a digit too many); then 1 to 17
    digits are tried in turn.
    """

    def search():
        tries = F.transform(F.sequence(F.lit(1), F.lit(17)), lambda p: F.printf(_sci_format(p - 1), a))
        return _sci_digits(F.element_at(F.filter(tries, lambda c: c.try_cast("double") == a), 1))

    def choose(j):
        k = F.length(j["digits"])
        shorter = F.printf(_sci_format(F.greatest(k - 2, F.lit(0))), a)
        return F.when((k <= 1) | (shorter.try_cast("double") != a), j).otherwise(search())

    return _let(_java_digits(a), choose)


def number_json(d: Column) -> Column:
    """A DOUBLE column in the canonical JSON number form (ECMAScript style);
    ``null`` for NULL. NaN and infinities, which JSON cannot hold, give NULL."""

    def body(s):
        digits, n = s["digits"], s["n"]
        k = F.length(digits)
        fixed_int = F.concat(digits, F.repeat(F.lit("0"), n - k))
        mid = F.concat(F.left(digits, n), F.lit("."), F.right(digits, k - n))
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -n), digits)
        p = n - 1
        expo = F.concat(
            F.left(digits, F.lit(1)),
            F.when(k > 1, F.concat(F.lit("."), F.right(digits, k - 1))).otherwise(F.lit("")),
            F.lit("e"),
            F.when(p >= 0, F.lit("+")).otherwise(F.lit("-")),
            F.abs(p).cast("string"),
        )
        return (
            F.when((k <= n) & (n <= 21), fixed_int)
            .when((n > 0) & (n <= 21), mid)
            .when((n > -6) & (n <= 0), small)
            .otherwise(expo)
        )

    text = F.concat(
        F.when(d < 0, F.lit("-")).otherwise(F.lit("")), _let(_shortest_digits(F.abs(d)), body)
    )
    return (
        F.when(d.isNull(), F.lit("null"))
        .when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("string"))
        .when(d == 0, F.lit("0"))
        .otherwise(text)
    )


def with_number_json(df: DataFrame, cols: list[str], suffix: str = "_json") -> DataFrame:
    """Add ``<col><suffix>``: each DOUBLE column of ``cols`` in canonical JSON
    number form, as :func:`number_json`.

    Intermediate values of all columns are computed together in two one-row
    generator steps, each once per row; only values whose Java text is not the
    shortest (rare) take the slower search.
    """
    from chargelake.functions.jsonvalue import compute_once

    first = {}
    for i, c in enumerate(cols):
        a = F.abs(F.col(c))
        j = a.cast("string")
        mant = F.get(F.split(j, "E"), 0)
        fp = F.coalesce(F.get(F.split(mant, r"\."), 1), F.lit(""))
        ip = F.get(F.split(mant, r"\."), 0)
        ex = F.coalesce(F.get(F.split(j, "E"), 1).try_cast("int"), F.lit(0))
        zeros = F.length(fp) - F.length(F.regexp_replace(fp, r"^0+", ""))
        first[f"_nj{i}_d"] = F.regexp_replace(F.concat(ip, fp), r"^0+|0+$", "")
        first[f"_nj{i}_n"] = F.when(ip != "0", F.length(ip) + ex).otherwise(ex - zeros)
    out = compute_once(df, **first)
    second = {}
    for i, c in enumerate(cols):
        a = F.abs(F.col(c))
        digits, n = F.col(f"_nj{i}_d"), F.col(f"_nj{i}_n")
        k = F.length(digits)
        shorter = F.printf(_sci_format(F.greatest(k - 2, F.lit(0))), a)
        suspect = (k > 1) & (shorter.try_cast("double") == a)
        found = _let(a, lambda x: _shortest_digits(x))
        second[f"_nj{i}_s"] = F.when(suspect, found).otherwise(F.struct(digits.alias("digits"), n.alias("n")))
    out = compute_once(out, **second)
    for i, c in enumerate(cols):
        d = F.col(c)
        s_ = F.col(f"_nj{i}_s")
        text = F.concat(F.when(d < 0, F.lit("-")).otherwise(F.lit("")), _es_body(s_["digits"], s_["n"]))
        out = out.withColumn(
            c + suffix,
            F.when(d.isNull(), F.lit("null"))
            .when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("string"))
            .when(d == 0, F.lit("0"))
            .otherwise(text),
        )
    return out.drop(*first, *second)


def _es_body(digits: Column, n: Column) -> Column:
    """ECMAScript text of 0.<digits> * 10**n (digits without leading or
    trailing zeros)."""
    k = F.length(digits)
    fixed_int = F.concat(digits, F.repeat(F.lit("0"), n - k))
    mid = F.concat(F.left(digits, n), F.lit("."), F.right(digits, k - n))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -n), digits)
    p = n - 1
    expo = F.concat(
        F.left(digits, F.lit(1)),
        F.when(k > 1, F.concat(F.lit("."), F.right(digits, k - 1))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(p >= 0, F.lit("+")).otherwise(F.lit("-")),
        F.abs(p).cast("string"),
    )
    return (
        F.when((k <= n) & (n <= 21), fixed_int)
        .when((n > 0) & (n <= 21), mid)
        .when((n > -6) & (n <= 0), small)
        .otherwise(expo)
    )


def long_json(x: Column) -> Column:
    """A BIGINT column in canonical JSON number form (numbers are doubles)."""
    return F.when(x.isNull(), F.lit("null")).when(
        F.abs(x) <= F.lit(2**53), x.cast("string")
    ).otherwise(number_json(x.cast("double")))


def int_json(x: Column) -> Column:
    """An INT column as canonical JSON text."""
    return F.when(x.isNull(), F.lit("null")).otherwise(x.cast("string"))


def object_json(fields: dict[str, Column]) -> Column:
    """Canonical JSON text of an object from ready-made canonical member texts.

    ``fields`` maps member names to columns already in canonical JSON form;
    members are written in canonical (UTF-16 code unit) key order.
    """
    names = sorted(fields, key=lambda k: k.encode("utf-16-be"))
    parts = [F.lit("{")]
    for i, name in enumerate(names):
        parts.append(F.lit(("," if i else "") + json.dumps(name, ensure_ascii=False) + ":"))
        parts.append(fields[name])
    parts.append(F.lit("}"))
    return F.concat(*parts)


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(text, 256)
