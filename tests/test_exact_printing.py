"""Which JSON texts need exact printing; all texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from chargelake.functions import canonical as C


def test_hex_digits_need_no_exact_printing(spark):
    plain = ['{"UUID":"3C8E1-4E5"}', '{"a":[1.05,10,"7e3"]}', '{"a":12.5}']
    exact = ['{"a":1.0E-7}', '{"a":[1.0,2]}', '{"a":-100.0}', "1.0", '{"a":1234567890123456}', '{"a":0.1234567890123456}', '{"a":0.0000001}', '{"\U0001f600":1}']
    df = spark.createDataFrame([(t,) for t in plain + exact], "t string")
    asked = {r.t for r in df.where(C._needs_helper(F.col("t"))).collect()}
    assert asked == set(exact)
