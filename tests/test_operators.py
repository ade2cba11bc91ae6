"""Operators checked against brute-force versions on small made-up tables with hot keys and copies."""

from __future__ import annotations

import random

from cohortlens.operators.joins import lookup_join, null_safe_join
from helpers import bag


def test_salted_lookup_equals_broadcast(spark):
    big = spark.createDataFrame([(i % 3 if i % 10 else 0, i) for i in range(2000)], "k int, line int")
    small = spark.createDataFrame([(0, "zero"), (1, "one"), (1, "uno")], "k int, name string")
    for how in ("inner", "left"):
        a = lookup_join(big, small, ["k"], how)
        b = lookup_join(big, small, ["k"], how, max_rows=0, salt_by=["line"], salts=5)
        assert bag(a.collect()) == bag(b.select(*a.columns).collect())


def test_null_safe_join(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20), ("b", 30)], "k string, y int")
    assert bag(null_safe_join(left, right, ["k"], "inner").collect()) == bag([(None, 1, 10), ("a", 2, 20)])
