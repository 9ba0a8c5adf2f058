"""File sources and sinks: text lines, CSV, JSON and Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``.

    Columns: file_name (base name), value. Line numbers are not recoverable
    from a splittable text scan; jobs that need them read a line table.
    """
    df = spark.read.text(path, recursiveFileLookup=True)
    return df.select(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1).alias("file_name"), "value")


def scan_sample_files(spark: SparkSession, path: str, id_pattern: str, id_name: str = "sample_id") -> DataFrame:
    """Lines of text files that hold one sample each: (sample id, line), all in one scan.

    The id stands only in a file's path: it is the first group of the regular
    expression ``id_pattern``. Files whose path gives no whole number have a
    NULL id.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    sample = F.regexp_extract(F.col("_metadata.file_path"), id_pattern, 1).try_cast("long")
    return lines.select(sample.alias(id_name), F.col("value").alias("line"))


# Marker for NULL in CSV written by this library, so that NULL and the empty
# string survive a round trip.
CSV_NULL = "\\N"


def scan_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored web pages, one file per page: (file_name, html).

    Each file is read whole, as a page must be parsed whole; files are
    spread over tasks one page at a time.
    """
    df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return df.select(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1).alias("file_name"),
                     F.col("value").alias("html"))


def scan_json_responses(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stored API response bodies, one JSON document per file, as typed rows.

    Unparsable files give a row of NULLs rather than failing the job.
    """
    df = spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
    return df.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1))


def scan_csv_strings(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                     null_value: str | None = None) -> DataFrame:
    """Header CSV with every column read as text (no type inference).

    Quoted fields may span lines. With ``null_value`` only that text reads
    as NULL and an empty field reads as the empty string.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    return reader.csv(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType | None = None,
                   rejected: str | None = None) -> DataFrame:
    """Header CSV with typed columns.

    Without ``schema`` the types are inferred in an extra pass over all rows,
    so a column with a single odd value becomes text. With ``schema`` a value
    that does not fit reads as NULL, and a header that does not match the
    schema is an error. ``rejected`` names a further column that holds the raw
    line of every row with a value or a number of fields that does not fit,
    and NULL for the others.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        schema = reader.option("inferSchema", True).csv(path).schema
    if rejected is not None:
        schema = StructType([*schema.fields, StructField(rejected, StringType())])
        reader = reader.option("columnNameOfCorruptRecord", rejected)
    return reader.option("inferSchema", False).option("enforceSchema", False).schema(schema).csv(path)


def scan_headerless_csv(spark: SparkSession, path: str, names: Sequence[str],
                        id_pattern: str | None = None, id_name: str = "sample_id") -> DataFrame:
    """Headerless CSV files with assigned column names, all in one scan.

    With ``id_pattern`` (a regex with one group), each row also gets an id
    taken from its file name, such as the sample number of a trace file.
    """
    schema = StructType([StructField(n, StringType()) for n in names])
    df = spark.read.schema(schema).csv(path)
    if id_pattern is not None:
        sid = F.regexp_extract(F.col("_metadata.file_name"), id_pattern, 1).try_cast("long")
        df = df.select(sid.alias(id_name), *names)
    return df


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              null_value: str | None = None) -> None:
    """Write a header CSV folder (no index column).

    With ``null_value`` NULLs are written as that marker and empty strings
    as a quoted empty field, so :func:`scan_csv_strings` can tell them apart.
    """
    out = df.select(*columns) if columns else df
    writer = (
        out.write.mode("overwrite").option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        writer = writer.option("nullValue", null_value).option("emptyValue", '""')
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
