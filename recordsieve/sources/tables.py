"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsieve.presets.biochar import SOURCE_TABLES, SPECS, TableSpec


class MissingTableError(RuntimeError):
    """A required source table is absent; the run must not go on."""

    def __init__(self, table: str, location: str):
        super().__init__(f"source table '{table}' is missing (looked at {location})")
        self.table = table
        self.location = location


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession, base_dir: str, spec: TableSpec | str, fmt: str = "parquet"
) -> DataFrame:
    """Read one table with its declared schema.

    Dirty text columns (the bag weight) stay text; nothing is inferred, so a
    file that drifts from the schema fails loudly instead of changing types.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    path = table_path(base_dir, spec.name, fmt)
    reader = spark.read.schema(spec.schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    elif fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    try:
        df = reader.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingTableError(spec.name, path) from exc
        raise
    return df


def read_table_set(
    spark: SparkSession,
    base_dir: str,
    names: Iterable[str] = SOURCE_TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read several tables; any missing one raises :class:`MissingTableError`
    before any work starts."""
    return {name: read_table(spark, base_dir, name, fmt) for name in names}


def scan_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``rows`` and ``columns`` read.

    Each count is a single partial/final aggregate over the table's scan;
    the four one-row results are unioned, so nothing but four numbers moves.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.col("rows"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_row_id(df: DataFrame, order_column: str = "sheet_row", id_column: str = "row_id") -> DataFrame:
    """Give every row a stable id that follows source order.

    The sheet position is unique within a table and fixed when the row is
    written, so it is itself the id: no ``monotonically_increasing_id`` (which
    depends on partitioning) and no global sort. Reruns and any partitioning
    give the same id to the same row.
    """
    return df.withColumn(id_column, F.col(order_column).cast("bigint"))
