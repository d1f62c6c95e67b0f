"""First rows per key where few keys repeat; all rows are made up for the test."""

from __future__ import annotations

from chargelake.operators.dedupe import first_per_key, first_per_repeated_key, repeated_keys


def test_only_rows_with_repeated_keys_are_shuffled(spark, scratch):
    rows = [(f"k{n}", 0, f"text {n}") for n in range(50)] + [("k1", 2, "later"), ("k2", -1, "earlier"), ("k2", -1, "earlier"), (None, 1, "a"), (None, 0, "b")]
    df = spark.createDataFrame(rows, "key string, pos int, text string")
    repeated_keys(df, ["key"]).write.parquet(f"{scratch}/repeated")
    repeated = spark.read.parquet(f"{scratch}/repeated")
    assert repeated.count() == 3
    got = first_per_repeated_key(df, ["key"], ["pos"], repeated)
    assert sorted(got.collect(), key=str) == sorted(first_per_key(df, ["key"], ["pos"]).collect(), key=str)
