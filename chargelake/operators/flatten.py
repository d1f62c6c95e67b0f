"""Flatten JSON documents into one column per leaf path, joined with '_'.

Leaf paths are discovered in one distributed pass: ``schema_of_variant_agg``
merges the shape of every document (partial aggregation per partition), and
Spark's own type parser turns the merged shape into a ``StructType``. Then one
generated ``select`` extracts every leaf.

Rules: nested objects flatten at any depth; arrays stay whole (as JSON text);
empty objects give no column; a path whose values have mixed kinds becomes a
JSON-text column; two paths that map to the same column name (``a_b`` and
``a.b``, or names differing only in case) are an error unless
``on_collision="suffix"``, which numbers the later ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargelake.functions import jsonvalue as J

log = logging.getLogger(__name__)


class FlattenCollision(ValueError):
    pass


def _as_struct_ddl(shape: str) -> str:
    """The merged variant shape with OBJECT<...> written as STRUCT<...>,
    leaving back-quoted field names untouched."""
    out, i, quoted = [], 0, False
    while i < len(shape):
        ch = shape[i]
        if ch == "`":
            quoted = not quoted
            out.append(ch)
            i += 1
        elif not quoted and shape.startswith("OBJECT<", i):
            out.append("STRUCT<")
            i += len("OBJECT<")
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def merged_shape(df: DataFrame, value: Column) -> T.DataType | None:
    """The merged shape of a VARIANT column over all rows, as a Spark type."""
    shape = df.select(F.schema_of_variant_agg(value)).first()[0]
    if shape is None:
        return None
    return T._parse_datatype_string(_as_struct_ddl(shape))


def leaf_paths(shape: T.DataType) -> list[tuple[tuple[str, ...], T.DataType]]:
    out: list[tuple[tuple[str, ...], T.DataType]] = []

    def walk(prefix: tuple[str, ...], t: T.DataType) -> None:
        if isinstance(t, T.StructType):
            for f in t.fields:
                walk(prefix + (f.name,), f.dataType)
        elif prefix:
            out.append((prefix, t))

    walk((), shape)
    return out


def _json_path(keys: tuple[str, ...]) -> str:
    return "$" + "".join("['" + k.replace("\\", "\\\\").replace("'", "\\'") + "']" for k in keys)


def _leaf(value: Column, keys: tuple[str, ...], t: T.DataType) -> Column:
    v = F.try_variant_get(value, _json_path(keys), "variant")
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.try_variant_get(value, _json_path(keys), "bigint")
    if isinstance(t, (T.DecimalType, T.DoubleType, T.FloatType)):
        return F.try_variant_get(value, _json_path(keys), "double")
    if isinstance(t, T.BooleanType):
        return F.try_variant_get(value, _json_path(keys), "boolean")
    if isinstance(t, T.StringType):
        return J.as_string(v)
    if isinstance(t, T.NullType):
        return F.lit(None).cast("string")
    return F.to_json(v)


def flatten(
    df: DataFrame,
    value_col: str,
    keep: list[str],
    sep: str = "_",
    on_collision: str = "raise",
) -> DataFrame:
    """One column per leaf path of the VARIANT ``value_col``, after ``keep``."""
    shape = merged_shape(df, F.col(value_col))
    if shape is None or not isinstance(shape, T.StructType) or not leaf_paths(shape):
        log.warning("no leaf paths found; the flattened frame has no value columns")
        return df.select(*keep)
    cols, seen = [], {c.lower() for c in keep}
    for keys, t in leaf_paths(shape):
        name = sep.join(keys)
        if name.lower() in seen:
            if on_collision == "raise":
                raise FlattenCollision(f"flattened column {name!r} collides with another path")
            n = 2
            while f"{name}{sep}{n}".lower() in seen:
                n += 1
            name = f"{name}{sep}{n}"
        seen.add(name.lower())
        cols.append(_leaf(F.col(value_col), keys, t).alias(name))
    return df.select(*keep, *cols)


def connection_children(docs: DataFrame) -> DataFrame:
    """Object elements of each document's Connections, with the parent's
    numeric ID as POI_ID (children without an ID are kept)."""
    return (
        docs.select(
            "source_path",
            "pos",
            J.integer_id(J.field(F.col("doc"), "$.ID")).alias("POI_ID"),
            F.posexplode(J.as_array(J.field(F.col("doc"), "$.Connections"))).alias("child_pos", "child"),
        )
        .where(J.kind(F.col("child")) == "object")
        .withColumn("child_pos", F.col("child_pos").cast("int"))
    )
