"""Readers for the awkward delimited exports panels usually arrive in.

All readers take every column as a string and leave typing to a column contract
(:func:`panelmart.sources.contracts.bind`), because an explicit Spark CSV schema
binds by position. ``NA`` is a real two-letter code, so no null marker other than
the empty cell is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.sources.contracts import NAME_RULES, bind


def read_csv(spark: SparkSession, path: str, sep: str = ",", multiline: bool = False) -> DataFrame:
    """A delimited file with a header; doubled quotes inside quoted cells are unescaped.

    ``multiline`` allows quoted cells with line breaks (such as geometry text in a
    semicolon export); Spark then reads each file in a single task.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("nullValue", "")
        .option("enforceSchema", False)
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A semicolon (or other) delimited export whose cells may hold commas and line breaks."""
    return read_csv(spark, path, sep=sep, multiline=True)


def read_with_preamble(spark: SparkSession, path: str, skip: int = 4, sep: str = ",", multiline: bool = False) -> DataFrame:
    """A delimited file (or a folder of such files) with ``skip`` metadata lines, blank ones included, above its header.

    Spark's CSV reader has no skip count, so the lines above the header are told by their content: they have fewer
    cells than it. Files are scanned in splits of any size, or with ``multiline``, which allows line breaks in quoted
    cells, each in one task that holds a row at a time. A row of the table that lacks cells raises an error.
    """
    # The start of any one file; what is read of the others is decided by their rows.
    start = spark.read.text(path).where("_metadata.file_block_start = 0").select("value").take(skip + 1)
    if len(start) <= skip:
        raise ValueError(f"{path}: fewer than {skip + 1} lines")
    *above, header = [_split_header(r["value"].removeprefix("\ufeff"), sep) for r in start]
    widest = max((len(cells) for cells in above), default=0)
    if widest >= len(header):
        raise ValueError(f"{path}: line {skip + 1} is no header, it has no more cells than a line above it")
    names = [f"c{i}" for i in range(len(header))]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in [*names, "_short"]))
           .options(sep=sep, quote='"', escape='"', nullValue="", multiLine=multiline, columnPruning=False, columnNameOfCorruptRecord="_short")
           .csv(path))
    is_header = F.concat_ws("\n", *names[1:]) == F.lit("\n".join(h for h in header[1:] if h))
    further = F.coalesce(*names[widest:]).isNotNull()
    in_table = (F.when(F.col("_short").isNull(), ~is_header)
                .when(further, F.raise_error(F.concat(F.lit(f"{path}: a row lacks cells: "), F.col("_short"))).cast("boolean"))
                .otherwise(False))
    return raw.where(in_table).select(*[F.col(c).alias(h) for c, h in zip(names, header)])


def _split_header(line: str, sep: str) -> list[str]:
    import csv
    import io

    return next(csv.reader(io.StringIO(line), delimiter=sep, quotechar='"', doublequote=True), [])


def read_name_rules(spark: SparkSession, path: str) -> DataFrame:
    """Curated name rules from ``source_name, iso3, action, note`` CSV.

    Without a ``line_no`` column the physical order of the file numbers the lines, for which one task reads it.
    """
    raw = read_csv(spark, path, multiline=True)
    if "line_no" not in raw.columns:
        raw = raw.coalesce(1).withColumn("line_no", F.monotonically_increasing_id() + 2)
    if "usda_name" in raw.columns and "source_name" not in raw.columns:
        raw = raw.withColumnRenamed("usda_name", "source_name")
    return bind(raw, NAME_RULES, "name rules")
