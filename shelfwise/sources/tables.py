"""Reading and writing the workload's tables.

Every reader applies the declared schema, so a column that happens to be all null in one
delivery keeps its type, and no inference pass is spent over the data.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of the workload."""

    stores: DataFrame
    weekly_context: DataFrame
    dept_sales: DataFrame
    unlabelled_weeks: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "stores": self.stores,
            "weekly_context": self.weekly_context,
            "dept_sales": self.dept_sales,
            "unlabelled_weeks": self.unlabelled_weeks,
        }


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Read all four raw tables from one folder."""
    return RawTables(*(read_table(spark, data_dir, n) for n in RAW_SCHEMAS))


def csv_files_by_header(spark: SparkSession, path: str, names: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path``, grouped by the columns that their header lines name.

    One pass over the first block of each file looks for the line with all ``names``, in any
    order and among others; only that line and the file's path come back for each file. Files
    without such a line raise an error, empty files are left out.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    bare = F.lower(F.regexp_replace("value", r'[\s"\uFEFF]', ""))
    wanted = F.array(*[F.lit(n.lower()) for n in names])
    is_header = F.lower("value").contains(names[0].lower()) & (F.size(F.array_except(wanted, F.split(bare, ","))) == 0)
    found = lines.where("file_block_start = 0").select("file_path", F.when(is_header, bare).alias("header")).distinct()
    headers: dict[str, str | None] = {}
    for file, header in found.collect():
        headers[file] = header or headers.get(file)
    missing = sorted(f for f, header in headers.items() if header is None)
    if missing:
        raise ValueError(f"no header line with the columns {names} in {missing[:5]}")
    files: dict[tuple[str, ...], list[str]] = {}
    for file, header in sorted(headers.items()):
        files.setdefault(tuple(header.split(",")), []).append(unquote(file))
    return files


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             null_value: str = "NA") -> DataFrame:
    """CSV files, each with a header line, as one table; ``null_value`` stands for null.

    With a schema, each file's columns are found by the names in its own header, so files may
    order them differently and have others besides. Text keeps its white space, quotes and line
    breaks; a value that does not fit its type stops the read. Files of tables without text
    columns can't hold line breaks within a value, so they are split among tasks.

    Without a schema Spark infers the types, which costs an extra pass and turns an all-null
    column into a string; all files must then have their columns in the same order.
    """
    reader = spark.read.options(header=True, nullValue=null_value, escape='"')
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {f.name.lower(): f.dataType for f in schema}
    reader = reader.options(mode="FAILFAST", multiLine=any(isinstance(t, T.StringType) for t in types.values()))
    parts = [
        reader.schema(T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])).csv(files)
        .select(*[F.col(f.name.lower()).alias(f.name) for f in schema])
        for header, files in csv_files_by_header(spark, path, schema.names).items()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table that a job writes, with its schema; empty while there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwriting Parquet sink; vector columns are written as Spark ML vectors."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwriting CSV sink with a header, which ``read_csv`` reads back exactly. Nulls are
    written as ``NA``, so a text ``NA`` comes back as null.

    ``single_file`` funnels the rows through one task; use it only for small reports such
    as metric tables, never for a table that grows with the data.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").options(
        header=True, nullValue="NA", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX").csv(path)


def land_tables(spark: SparkSession, data_dir: str, dest: str) -> DataFrame:
    """Copy the four raw tables, unchanged and with their declared schemas, to
    ``<dest>/<name>`` (replacing earlier copies) and report table, rows and columns as
    counted on the landed copies. Running it twice leaves the same landed data."""
    parts = []
    for name, df in read_raw(spark, data_dir).as_dict().items():
        path = f"{dest.rstrip('/')}/{name}"
        write_parquet(df, path)
        landed = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
        parts.append(landed.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows",
            F.lit(len(landed.columns)).cast("int").alias("columns")))
    return reduce(DataFrame.unionByName, parts)


def metrics_table(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """Turn a handful of metric tuples or dicts into a DataFrame."""
    return spark.createDataFrame(rows, schema)


def register_views(**tables: DataFrame) -> None:
    """Name DataFrames as temporary views so that SQL can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def storage_zone(spark: SparkSession) -> str:
    """Folder where jobs write their tables, models and progress.

    It is the shared folder the cluster names in ``spark.checkpoint.dir``. When that is
    unset, the session's warehouse folder is used instead.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    try:
        ckpt = spark.sparkContext.getCheckpointDir()
    except Exception:
        ckpt = None
    if ckpt:
        return ckpt.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfwise_zone"


def zone_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([storage_zone(spark), *parts])


def dataset_zone(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder in the storage zone reserved for the data in ``data_dir``.

    Jobs over different input folders never overwrite each other's outputs.
    """
    clean = data_dir.rstrip("/")
    tag = clean.rsplit("/", 1)[-1] or "data"
    digest = hashlib.sha1(clean.encode()).hexdigest()[:10]
    return zone_path(spark, "shelfwise", f"{tag}-{digest}", *parts)
