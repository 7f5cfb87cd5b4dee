"""Cleaned tables as text files, for people and tools that work from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsieve.functions.values import nan_to_null
from recordsieve.presets.biochar import BAGS, SOURCE_TABLES, SPECS
from recordsieve.sources import sinks

#: A text with line breaks in its cells is read by one task for each file.
FILE_ROWS = 1_000_000
# Every cell is quoted and taken as it is, outer spaces and line breaks too.
FORMAT = {"header": "true", "quoteAll": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def text_columns(sheet: str) -> list[str]:
    """The columns of a table's text files: those of its source, in order,
    without the sheet position."""
    return [c for c in SPECS[sheet].columns if c != SPECS[sheet].order_column]


def _types(sheet: str) -> dict[str, str]:
    """What each cell is read back as: numbers as such, all else as text."""
    numbers = {f.name: f.dataType.simpleString() for f in SPECS[sheet].schema.fields if f.dataType.simpleString() in ("double", "bigint")}
    return {c: "double" if (sheet, c) == (BAGS, "weight") else numbers.get(c, "string") for c in text_columns(sheet)}


def export_text(df: DataFrame, sheet: str, table_dir: str) -> DataFrame:
    """Write one cleaned table as CSV files with a header, which become the
    table's current version, and return them read back. Nulls and NaN are
    empty cells, as are columns that ``df`` lacks."""
    df = sinks.conform_columns(df, tuple(text_columns(sheet)), SPECS[sheet])
    cells = [nan_to_null(c).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes]
    path = sinks.new_version(df.select(*cells), table_dir, sheet, fmt="csv", options=FORMAT | {"maxRecordsPerFile": str(FILE_ROWS)})
    return read_text(df.sparkSession, path, sheet)


def read_text(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    schema = ", ".join(f"`{c}` {kind}" for c, kind in _types(sheet).items())
    return spark.read.options(**FORMAT, multiLine="true", mode="FAILFAST").schema(schema).csv(path)


def filled_cells(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of a table: its place, the table's rows, how many cells are
    filled and how many distinct values they hold. Equal cells are counted
    before anything is shuffled."""
    def text(name: str, kind: str) -> Column:
        # Adding zero makes a negative zero equal to zero.
        value = (F.col(name) + F.lit(0.0)).cast("string") if kind == "double" else F.col(name).cast("string")
        return F.when(value != "", value)

    cells = F.array(*(F.struct(F.lit(i).alias("position"), text(c, kind).alias("cell")) for i, (c, kind) in enumerate(df.dtypes, 1)))
    each = df.select(F.explode(cells).alias("_c")).where("_c.cell is not null").groupBy("_c.position", "_c.cell").agg(F.count(F.lit(1)).alias("n"))
    filled = each.groupBy("position").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"))
    names = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name")) for i, c in enumerate(df.columns, 1)))
    rows = df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.explode(names).alias("_n")).select("rows", "_n.*")
    zero = F.lit(0).cast("bigint")
    return rows.join(filled, "position", "left").select(
        F.lit(table_name).alias("table_name"), "position", "column_name", "rows",
        F.coalesce("filled", zero).alias("filled"), F.coalesce("distinct_values", zero).alias("distinct_values"))


def export_cleaned(cleaned: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write all four cleaned tables as text and tell what the files hold."""
    parts = [filled_cells(export_text(cleaned[n], n, f"{out_dir}/{SPECS[n].cleaned_name}"), SPECS[n].cleaned_name) for n in SOURCE_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
