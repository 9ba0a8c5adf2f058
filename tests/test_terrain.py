import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from quarry.operators.profiling import describe_columns, histogram


def test_quartile_literals(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int")
    row = describe_columns(df, {"v": F.col("v")}, quartiles=True).first()
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 3.25)


def test_histogram_constant_and_last_bin(spark):
    df = spark.createDataFrame([(5, 0), (5, 10), (5, 5)], "c int, v int")
    rows = {(r.column_name, r.bin): r for r in histogram(df, ["c", "v"], bins=2).collect()}
    assert rows[("c", 0)].n == 3 and rows[("c", 0)].lo == rows[("c", 0)].hi == 5.0
    assert ("c", 1) not in rows
    assert rows[("v", 0)].n == 1 and rows[("v", 1)].n == 2
