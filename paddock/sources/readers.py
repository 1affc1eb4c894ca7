"""File readers for raw deliveries (CSV, JSON lines, nested and multi-line JSON).

Deliveries live in dated folders below a table's root, either
``<root>/<yyyy-MM-dd>/...`` or ``<root>/file_date=<yyyy-MM-dd>/...``. No reader
sets a parse mode or null marker, so Spark's permissive defaults apply: a value
that does not fit its type becomes NULL and the rest of the row survives.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The last folder of a file's path that is named by a delivery date.
_DATED_FOLDER = r".*/(?:file_date=)?(\d{4}-\d{2}-\d{2})/"


def delivery_date_of_file() -> Column:
    """The delivery date named by the folder a row's file sits in, else NULL."""
    # Matched once for each row; a comparison beside the value would match it again.
    return F.nullif(F.regexp_extract(F.col("_metadata.file_path"), _DATED_FOLDER, 1), F.lit(""))


def read_csv_header(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """CSV files with a header line, at any depth; the header is skipped and columns bind
    by position."""
    return spark.read.schema(schema).option("header", True).option("recursiveFileLookup", True).csv(path)


def read_csv_folder(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Every headerless CSV file below ``path`` (any depth) as one table."""
    return (spark.read.schema(schema).option("header", False)
            .option("recursiveFileLookup", True).csv(path))


def read_json_lines(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Line-delimited JSON; fields bind by exact name. ``schema`` may be DDL text."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).json(path)


def read_json_multiline(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Multi-line JSON files; a top-level array yields one row per element.

    A whole file is one parse unit, so parallelism comes from the number of files.
    """
    return (spark.read.schema(schema).option("multiLine", True)
            .option("recursiveFileLookup", True).json(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds readable files (listed by Spark, any file system)."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").limit(1).collect()
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def delivery_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of every delivery below ``path`` by date, listed without reading a file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    dated = r"^(.*/(?:file_date=)?(\d{4}-\d{2}-\d{2}))/"
    named = files.select(F.regexp_extract("path", dated, 1).alias("folder"), F.regexp_extract("path", dated, 2).alias("date"))
    return {r["date"]: r["folder"] for r in named.where("date != ''").distinct().collect()}


def dated_delivery_path(spark: SparkSession, root: str, file_date: str) -> str:
    """Folder of one dated delivery below ``root``: ``file_date=<yyyy-MM-dd>`` if it
    exists, else ``<yyyy-MM-dd>``."""
    named = f"{root.rstrip('/')}/file_date={file_date}"
    return named if path_exists(spark, named) else f"{root.rstrip('/')}/{file_date}"


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A Parquet folder, plain or partitioned; ``columns`` restores a column order,
    since partition columns come back last."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table as captured in Parquet: ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
