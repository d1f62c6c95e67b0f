"""JSON value functions over Spark's VARIANT type.

All of these are built-in column expressions, so they run inside whole-stage
code generation; nothing leaves the JVM.

Strictness. ``try_parse_json`` reads one value and ignores whatever follows it,
so ``{"a":1} junk`` would pass. :func:`parse_strict` wraps the text in an array
that ends with a marker string and accepts the text only when the array parses
to exactly the value and the marker. NaN, Infinity, single quotes, raw control
characters and truncation are already rejected by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker strings closing the wrapper array used by parse_strict. The second is
# used for texts that happen to contain the first.
_END_MARKS = ("⁣end-of-value:7f3a9c⁣", "⁣end-of-value:b81e05⁣")

# Numbers written as text count as numbers when they are an optional sign,
# digits with an optional fraction (or a fraction alone) and an optional
# exponent; no spaces or units. Integers are an optional sign and digits.
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def compute_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    The values pass through a one-row ``inline`` generator, which the optimizer
    neither inlines into every later use nor pushes filters through, so an
    expensive expression (parsing a document, printing it) runs once however
    often its result is used.
    """
    packed = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select("*", F.inline(packed))


def _mark_for(text: Column) -> Column:
    first, second = _END_MARKS
    return F.when(F.contains(text, F.lit(first)), F.lit(second)).otherwise(F.lit(first))


def _wrap(text: Column, mark: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))


def _unwrap(wrapped: Column, mark: Column) -> Column:
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == mark) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_strict(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one RFC 8259 JSON value, else SQL NULL.

    White space around the value is allowed. A JSON ``null`` gives a variant
    null, which is not SQL NULL, so "valid null" and "malformed" stay apart.
    For large texts used many times prefer :func:`with_strict_json`.
    """
    mark = _mark_for(text)
    return _unwrap(_wrap(text, mark), mark)


def with_strict_json(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the strict parse of ``text_col`` (see :func:`parse_strict`),
    parsing each text once."""
    text = F.col(text_col)
    staged = compute_once(df, _mark=_mark_for(text), _wrapped=_wrap(text, _mark_for(text)))
    return compute_once(staged, **{out_col: _unwrap(F.col("_wrapped"), F.col("_mark"))}).drop(
        "_mark", "_wrapped"
    )


#: Longest text, in bytes, that becomes one VARIANT. A VARIANT holds at most 128 MiB
#: and can be three times as large as its text.
ONE_VARIANT = 16 << 20
_STRICT_READER = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def _members(text: Column, mark: Column, kind: str) -> Column:
    """The members of a JSON array or object, each a VARIANT of its own."""
    array = kind == "array<variant>"
    end = F.concat(F.lit(',["' if array else ',{"'), mark, F.lit('"]]' if array else '":0}]'))
    parts = F.from_json(F.concat(F.lit("["), text, end), f"array<{kind}>", _STRICT_READER)
    last = F.get(parts, F.lit(1))
    closing = F.try_variant_get(F.get(last, F.lit(0)), "$", "string") if array else F.get(F.map_keys(last), F.lit(0))
    return F.when((F.size(parts) == 2) & (closing == mark), F.get(parts, F.lit(0)))


def with_json_elements(df: DataFrame, text_col: str) -> DataFrame:
    """Add what a strict JSON text of any length holds.

    ``elements`` has the VARIANTs of an array and is NULL for other values;
    ``json_state`` is ``malformed``, ``falsy`` or ``truthy``. Texts too long for one
    VARIANT are read member by member, so only a single member is limited in size.
    """
    text, mark = F.col(text_col), _mark_for(F.col(text_col))
    short = F.octet_length(text) <= ONE_VARIANT
    opening = F.substring(F.ltrim(F.substring(text, 1, 1 << 16), F.lit(" \t\r\n")), 1, 1)
    staged = compute_once(
        df,
        _mark=mark,
        _wrapped=F.when(short, _wrap(text, mark)),
        _array=F.when(~short & (opening == "["), _members(text, mark, "array<variant>")),
        _object=F.when(~short & (opening == "{"), F.size(_members(text, mark, "map<string,variant>"))),
    )
    staged = compute_once(staged, _value=_unwrap(F.col("_wrapped"), F.col("_mark")))
    staged = compute_once(staged, elements=F.coalesce(as_array(F.col("_value")), F.col("_array")))
    state = (
        F.when(F.col("elements").isNotNull(), F.size("elements") > 0)
        .when(F.col("_object").isNotNull(), F.col("_object") > 0)
        .when(F.col("_value").isNotNull(), truthy(F.col("_value")))
    )
    named = F.when(state, F.lit("truthy")).when(~state, F.lit("falsy")).otherwise(F.lit("malformed"))
    return compute_once(staged, json_state=named).drop("_mark", "_wrapped", "_array", "_object", "_value")


# First character of a value's JSON text to its kind; anything else is a number.
_KINDS = {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}

# JSON texts of falsy values as ``to_json`` prints them (numbers are
# normalised, so zero prints as 0, or as 0.0 / -0.0 when held as a double).
_FALSY_TEXTS = ("null", '""', "[]", "{}", "false", "0", "0.0", "-0.0")

_NUMERIC_STRING = r'^"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"$'
_INTEGER_VALUE = r'^"?([+-]?[0-9]+)"?$'


def kind_of_text(json_text: Column) -> Column:
    """Kind of a value from its ``to_json`` text: object, array, string, number,
    boolean or null; SQL NULL when the value is absent."""
    kinds = F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])
    return F.when(
        json_text.isNotNull(),
        F.coalesce(F.element_at(kinds, F.substring(json_text, 1, 1)), F.lit("number")),
    )


def kind(v: Column) -> Column:
    """Kind of a VARIANT value (see :func:`kind_of_text`)."""
    return kind_of_text(F.to_json(v))


def field(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path, SQL NULL when the path is absent.

    A path through a null or non-object value is absent as well.
    """
    return F.try_variant_get(v, path, "variant")


def truthy_text(json_text: Column) -> Column:
    """Python truthiness from a value's ``to_json`` text (see :func:`truthy`)."""
    return F.coalesce(~json_text.isin(*_FALSY_TEXTS), F.lit(False))


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: absent, null, "", 0, false, [] and {}
    are false; everything else, including the string "0" and blanks, is true."""
    return truthy_text(F.to_json(v))


def as_string(v: Column) -> Column:
    """The text of a JSON string; SQL NULL for every other kind."""
    return F.when(F.startswith(F.to_json(v), F.lit('"')), F.try_variant_get(v, "$", "string"))


def number_text(v: Column) -> Column:
    """Decimal text of a JSON number, or of a string holding a decimal number
    (sign, digits, point, exponent); SQL NULL for anything else."""
    t = F.to_json(v)
    return F.when(t.rlike("^-?[0-9]"), t).otherwise(
        F.nullif(F.regexp_extract(t, _NUMERIC_STRING, 1), F.lit(""))
    )


def as_double(v: Column) -> Column:
    """A JSON number or numeric text as DOUBLE; junk, booleans, objects and
    nulls give SQL NULL."""
    return number_text(v).try_cast("double")


def as_rounded_int(v: Column) -> Column:
    """A JSON number or numeric text rounded half away from zero to INT;
    SQL NULL for junk and for results outside the 32-bit signed range."""
    r = F.round(number_text(v).try_cast("decimal(38,18)"), 0)
    return F.when(r.between(INT32_MIN, INT32_MAX), r.cast("int"))


def integer_id(v: Column) -> Column:
    """A JSON integer, or integer text, within 64 bits as BIGINT; else NULL.

    Fractional numbers (``1.5``) and text such as ``'abc'`` are not integers.
    """
    t = F.to_json(v)
    return F.nullif(F.regexp_extract(t, _INTEGER_VALUE, 1), F.lit("")).try_cast("bigint")


def key_text(v: Column) -> Column:
    """A key value as text: a JSON string as itself, any other value as its
    JSON text (``123`` gives ``'123'``)."""
    t = F.to_json(v)
    return F.when(F.startswith(t, F.lit('"')), F.try_variant_get(v, "$", "string")).otherwise(t)


def as_object_map(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; NULL for other kinds."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A JSON array as ``array<variant>``; NULL for other kinds."""
    return F.try_variant_get(v, "$", "array<variant>")


def _by_key(a: Column, b: Column) -> Column:
    return F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)


def text_with_top_level_field(doc: Column, name: str, value: Column) -> Column:
    """JSON text of the object ``doc`` with top-level ``name`` set to the JSON
    string ``value`` (replacing any existing value), keys in sorted order.

    Printed straight from the object's sorted entries, without re-parsing.
    """
    m = as_object_map(doc)
    kept = F.map_filter(m, lambda k, _v: k != F.lit(name))
    tagged = F.map_concat(kept, F.create_map(F.lit(name), value.cast("variant")))
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(tagged), _by_key)))


def with_top_level_field(doc: Column, name: str, value: Column) -> Column:
    """The object ``doc`` with top-level ``name`` set to the JSON string
    ``value``, replacing any existing value. Returns VARIANT."""
    m = as_object_map(doc)
    kept = F.map_filter(m, lambda k, _v: k != F.lit(name))
    tagged = F.map_concat(kept, F.create_map(F.lit(name), value.cast("variant")))
    return F.parse_json(F.to_json(tagged))
