"""The landing zone sink: one JSON document per line, a folder per country.

Each line is ``{"pos": <array position>, "doc": <document>}`` so ingest order
survives, and files are splittable JSON Lines rather than one array per file.

Writes are range-partitioned by (country, position), so a country holding a
third of all documents is still written by many tasks.

Countries are landed in waves. A wave writes its countries under
``<root>/wave=<n>/country_code=<CC>/`` and is published by a marker file
``<root>/_waves/<n>.json`` naming them, written last with an atomic rename. A
country is landed when a published wave names it, so a stopped job leaves no
half-landed country, and a restarted job lands only the rest. Nothing already
landed is ever overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.sources import fs


class LandingZone:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def marker_dir(self) -> str:
        return f"{self.root}/_waves"

    def waves(self) -> list[dict]:
        out = []
        for name in fs.list_names(self.spark, self.marker_dir):
            if name.endswith(".json"):
                out.append(json.loads(fs.read_text(self.spark, f"{self.marker_dir}/{name}")))
        return sorted(out, key=lambda w: w["wave"])

    def landed_countries(self) -> set[str]:
        return {c for w in self.waves() for c in w["countries"]}

    def land(
        self,
        documents: DataFrame,
        countries: list[str],
        wave_size: int = 64,
        after_wave: Callable[[int], None] | None = None,
    ) -> list[str]:
        """Land the ``documents`` (country_code, pos, response_id, document) of
        the given countries not landed yet, in waves. Returns those landed now."""
        done = self.landed_countries()
        todo = sorted(c for c in countries if c not in done)
        start = len(self.waves())
        landed = []
        for i in range(0, len(todo), wave_size):
            wave = start + i // wave_size
            chunk = todo[i : i + wave_size]
            path = f"{self.root}/wave={wave:05d}"
            (
                documents.where(F.col("country_code").isin(chunk))
                .select(
                    "country_code",
                    "pos",
                    F.to_json(
                        F.struct("pos", "response_id", F.parse_json("document").alias("doc"))
                    ).alias("line"),
                )
                .repartitionByRange("country_code", "pos")
                .drop("pos")
                .write.mode("overwrite")
                .partitionBy("country_code")
                .text(path)
            )
            fs.write_text_atomically(
                self.spark, f"{self.marker_dir}/{wave:05d}.json", json.dumps({"wave": wave, "countries": chunk})
            )
            landed.extend(chunk)
            if after_wave is not None:
                after_wave(wave)
        return landed

    def read(self) -> DataFrame:
        """Every landed line of published waves: country_code, file_name, pos,
        response_id, document (JSON text)."""
        waves = self.waves()
        schema = "country_code string, file_name string, pos int, response_id bigint, document string"
        if not waves:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/wave={w['wave']:05d}" for w in waves]
        lines = self.spark.read.option("basePath", self.root).text(paths)
        published = [(w["wave"], c) for w in waves for c in w["countries"]]
        keep = self.spark.createDataFrame(published, "wave int, country_code string")
        line = F.parse_json("value")
        return (
            lines.join(F.broadcast(keep), ["wave", "country_code"], "left_semi")
            .select(
                "country_code",
                F.concat(F.lit("pois_"), F.col("country_code"), F.lit(".json")).alias("file_name"),
                F.try_variant_get(line, "$.pos", "int").alias("pos"),
                F.try_variant_get(line, "$.response_id", "bigint").alias("response_id"),
                F.to_json(F.try_variant_get(line, "$.doc", "variant")).alias("document"),
            )
        )
