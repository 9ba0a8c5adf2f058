"""Table profiling: shape, numeric and categorical summaries, bins.

Every summary here is one or two aggregate passes with partial aggregation;
only per-column extremes (two numbers per column) are brought to the driver,
to turn bin edges into literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, simple type name, row count."""
    fields = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(F.array(*fields)), "n_rows")


def describe_columns(df: DataFrame, columns: dict[str, Column], quartiles: bool = False,
                     value_type: str = "double") -> DataFrame:
    """Count, mean, sample stddev, min and max (and exact quartiles) per column.

    ``columns`` maps output names to expressions. All statistics come from a
    single aggregate; the one-row result is reshaped into one row per column.
    Quartiles interpolate linearly at position q*(n-1).
    """
    aggs, rows = [], []
    for i, (name, expr) in enumerate(columns.items()):
        aggs += [
            F.count(expr).alias(f"n{i}"), F.avg(expr).alias(f"mean{i}"),
            F.stddev_samp(expr).alias(f"sd{i}"), F.min(expr).alias(f"min{i}"), F.max(expr).alias(f"max{i}"),
        ]
        parts = [
            F.lit(name).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").cast(value_type).alias("min"),
        ]
        if quartiles:
            aggs.append(F.percentile(expr, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"))
            parts += [F.col(f"q{i}")[k].alias(q) for k, q in enumerate(["q25", "q50", "q75"])]
        parts.append(F.col(f"max{i}").cast(value_type).alias("max"))
        rows.append(F.struct(*parts))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate 25/50/75 percentiles per column with rank error <= 1/accuracy.

    Each task keeps a bounded quantile summary; summaries merge in the final
    aggregate, so memory does not grow with the row count.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = [F.percentile_approx(F.col(c), probs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
    rows = [
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"q{i}")[k].cast("double").alias(q) for k, q in enumerate(["q25", "q50", "q75"])])
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Min and max of each column (a bounded summary collected to the driver)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("double"), F.max(c).cast("double")]
    row = df.agg(*aggs).first()
    return {c: (row[2 * i], row[2 * i + 1]) for i, c in enumerate(columns)}


def bin_index(value: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin of ``value`` in [lo, hi]; the last bin is closed.

    Multiplying before the one division keeps whole numbers in their exact bin.
    """
    if lo is None or hi is None or hi == lo:
        return F.lit(0)
    return F.least(F.floor((value.cast("double") - F.lit(lo)) * bins / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bins per column with counts, empty bins included.

    A constant column has one bin (lo = hi = the value). Column extremes are
    computed first; values are then binned and counted in one aggregate, and
    the counts are attached to the complete list of bins (columns x bins
    rows, a bounded table).
    """
    spark = df.sparkSession
    ranges = column_ranges(df, columns)
    binned = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), bin_index(F.col(c), *ranges[c], bins).alias("bin"))
        for c in columns
    ])))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    edges = []
    for c in columns:
        lo, hi = ranges[c]
        if lo is None:
            continue
        if hi == lo:
            edges.append((c, 0, lo, hi))
            continue
        edges += [(c, b, lo + b * (hi - lo) / bins, lo + (b + 1) * (hi - lo) / bins) for b in range(bins)]
    frame = spark.createDataFrame(edges, "column_name string, bin int, lo double, hi double")
    return (
        frame.join(F.broadcast(counts), ["column_name", "bin"], "left")
        .select("column_name", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def pair_density(df: DataFrame, pairs: Sequence[tuple[str, str]], label: str, bins: int = 20) -> DataFrame:
    """Counts per (column pair, x bin, y bin, label): data behind scatter plots."""
    cols = sorted({c for p in pairs for c in p})
    ranges = column_ranges(df, cols)
    cells = df.select(label, F.inline(F.array(*[
        F.struct(F.lit(x).alias("x_column"), F.lit(y).alias("y_column"),
                 bin_index(F.col(x), *ranges[x], bins).alias("xbin"),
                 bin_index(F.col(y), *ranges[y], bins).alias("ybin"))
        for x, y in pairs
    ])))
    return (
        cells.groupBy("x_column", "y_column", "xbin", "ybin", label)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("x_column", "y_column", "xbin", "ybin", label, "n")
    )


def describe_categorical(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key and column: non-null count, distinct values, commonest frequency.

    Values are counted per (key, column, value) first, so a key holding a
    large share of the rows is spread over tasks by its values; NULL values
    stay as a group of their own so every key gets a row for every column.
    """
    long = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])))
    per_value = long.groupBy(key, "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    return per_value.groupBy(key, "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("n"),
        F.count("value").alias("n_distinct"),
        F.coalesce(F.max(F.when(F.col("value").isNotNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("top_freq"),
    )


def digit_profile(df: DataFrame, value: Column) -> DataFrame:
    """(position, digit, n) over the decimal digits of non-negative integers."""
    v = value.cast("long")
    digits = df.where(v.isNotNull() & (v >= 0)).select(
        F.posexplode(F.regexp_extract_all(v.cast("string"), F.lit("[0-9]"), F.lit(0))).alias("position", "d")
    )
    return digits.groupBy(
        F.col("position").cast("int").alias("position"), F.col("d").cast("int").alias("digit")
    ).agg(F.count(F.lit(1)).alias("n"))
