"""Table specifications of the stored site and connection tables.

A :class:`TableSpec` is the schema, key and digest column of one table; the
merge, constraint checks and schema evolution all read it, so the charging-site
model is one configuration of generic operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    values: tuple[str, ...]
    hash_col: str | None = "payload_hash"
    audit: tuple[str, ...] = ("created_at", "updated_at")
    surrogate: str | None = None
    not_null: tuple[str, ...] = field(default=())
    # Values that merges leave in the batch that brought them; rules and comparisons need none.
    left_in_batch: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """``df`` with exactly this table's columns and types; missing
        columns (such as a digest that predates the table) become NULL."""
        cols = []
        for f in self.schema.fields:
            c = F.col(f.name) if f.name in df.columns else F.lit(None)
            cols.append(c.cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def without(self, column: str) -> "TableSpec":
        fields = [f for f in self.schema.fields if f.name != column]
        return TableSpec(
            self.name,
            T.StructType(fields),
            self.keys,
            tuple(v for v in self.values if v != column),
            None if self.hash_col == column else self.hash_col,
            self.audit,
            self.surrogate,
            self.not_null,
            tuple(v for v in self.left_in_batch if v != column),
        )

    def referring(self) -> "TableSpec":
        """The table as merges keep it: ``batch`` names the batch that holds the row's
        ``left_in_batch`` values, which are then NULL here. It is NULL for a row that has its own."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())])
        return replace(self, schema=schema, values=(*self.values, "batch"))


POIS = TableSpec(
    name="pois",
    schema=T.StructType(
        [
            T.StructField("poi_uuid", T.StringType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("raw_json", T.StringType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("updated_at", T.TimestampNTZType()),
            T.StructField("payload_hash", T.StringType()),
        ]
    ),
    keys=("poi_uuid",),
    values=("country_code", "title", "latitude", "longitude", "raw_json", "payload_hash"),
    not_null=("poi_uuid",),
    left_in_batch=("title", "latitude", "longitude", "raw_json"),
)

CONNECTIONS = TableSpec(
    name="connections",
    schema=T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("poi_uuid", T.StringType()),
            T.StructField("connection_id", T.LongType()),
            T.StructField("connection_type", T.StringType()),
            T.StructField("power_kw", T.DoubleType()),
            T.StructField("voltage", T.IntegerType()),
            T.StructField("amperage", T.IntegerType()),
            T.StructField("raw_json", T.StringType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("updated_at", T.TimestampNTZType()),
            T.StructField("payload_hash", T.StringType()),
        ]
    ),
    keys=("poi_uuid", "connection_id"),
    values=("connection_type", "power_kw", "voltage", "amperage", "raw_json", "payload_hash"),
    surrogate="id",
    not_null=("id", "poi_uuid"),
    left_in_batch=("connection_type", "power_kw", "voltage", "amperage", "raw_json"),
)
