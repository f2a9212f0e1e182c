"""Dimension maintenance: hashes, calendar, Type 1 and Type 2 loads, keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from storefront.config import RunContext
from storefront.operators.keys import sequential_keys

R1 = RunContext("r1", dt.datetime(2026, 2, 1))
R2 = RunContext("r2", dt.datetime(2026, 3, 1))
R3 = RunContext("r3", dt.datetime(2026, 4, 1))
CUSTOMER_DDL = ("customer_id bigint, first_name string, last_name string, email string, "
                "signup_date date, country string, state string, city string, age bigint, "
                "gender string")


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_DDL)


def ann(city="Austin", signup=dt.date(2020, 1, 1), cid=1):
    # A made-up customer for the test.
    return (cid, "Ann", "Lee", "ann@x.com", signup, "Usa", "Texas", city, 30, "F")


def versions(df, cid):
    return [(r["valid_from"], r["valid_to"], r["is_current"], r["city"])
            for r in df.where(F.col("customer_id") == cid).orderBy("valid_from").collect()]


def test_sequential_keys_independent_of_partitioning(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("bid")).distinct()
    expected = {r["bid"]: r["k"] for r in ids.withColumn(
        "k", F.row_number().over(Window.orderBy("bid")) + 10).collect()}
    for parts, per_range in ((1, 10_000), (7, 10_000), (7, 600)):
        got = sequential_keys(ids.repartition(parts), "bid", "k", offset=10,
                              rows_per_range=per_range)
        assert {r["bid"]: r["k"] for r in got.collect()} == expected
