"""Readers and writers for CSV and Parquet exports of the ledger and forecasts.

CSV is always read with an explicit schema, never inferred: customer and
material codes stay text (leading zeros kept), and an unnamed index column
left by spreadsheet tools is dropped. Parquet folders are read with schema
merging and pruned by their partition columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDEX_COLUMNS = ("", "_c0", "Unnamed: 0", "index")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV with a header row read with ``schema``; a leading unnamed index column is dropped.

    The schema lists the data columns; when the file starts with an index
    column, the header is used to detect it and the remaining columns are
    read by name.
    """
    header = spark.read.option("header", True).csv(path).columns
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    if header and header[0] in INDEX_COLUMNS:
        with_index = T.StructType([T.StructField(header[0] or "_c0", T.StringType()),
                                   *schema.fields])
        df = spark.read.option("header", True).option("enforceSchema", False) \
            .schema(with_index).csv(path)
        return df.drop(with_index.fields[0].name)
    return spark.read.option("header", True).schema(schema).csv(path)


def read_parquet_folder(spark: SparkSession, root: str, **partitions: str) -> DataFrame:
    """All Parquet files below ``root`` with merged schemas, filtered on partition columns.

    Filters on partition columns (such as ``country='US'``) prune folders
    before any file is opened.
    """
    df = spark.read.option("mergeSchema", True).parquet(root)
    for column, value in partitions.items():
        df = df.where(F.col(column) == F.lit(value))
    return df


def write_parquet_new(df: DataFrame, path: str) -> None:
    """Write Parquet to a path that must not exist yet; an existing path is an error."""
    df.write.mode("errorifexists").parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header and no index column, overwriting or appending."""
    df.write.mode(mode).option("header", True).csv(path)


def preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first n rows in key order: a deterministic preview, not an arbitrary sample."""
    return df.orderBy(*keys).limit(n)


def forecast_origin_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Forecast files store the origin month as days since 1970-01-01; restore the date."""
    return df.withColumn(column, F.date_from_unix_date(F.col(column).cast("int")))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A SQL table over JDBC, read in parallel slices of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions, properties=props)


# Texts come back as they were: spaces and quotes kept, null (nothing) apart from empty text ("").
EXACT_CSV = {"header": False, "quote": '"', "escape": '"', "emptyValue": '""', "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False}


def write_exact_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header whose texts :func:`read_named_csv` reads back unchanged; a rerun replaces them."""
    df.write.mode("overwrite").options(**{**EXACT_CSV, "header": True}).csv(path)


def read_named_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The rows of CSV files as maps from column name to text, in column ``cells``.

    Every file begins with a header that holds at least ``names``; its columns can
    stand in another order than those of other files.
    """
    # without a null value of its own, the reader would take empty text for null
    raw = spark.read.options(**{**EXACT_CSV, "emptyValue": "", "nullValue": "\0", "multiLine": True}).csv(path)
    rows = raw.select(F.array(*raw.columns).alias("values"), F.col("_metadata.file_path").alias("file"))
    is_header = F.size(F.array_except(F.lit(names), "values")) == 0
    headers = rows.where(is_header).groupBy("file").agg(F.first("values").alias("names"))
    return rows.where(~is_header).join(headers, "file").select(F.map_from_arrays("names", "values").alias("cells"))
