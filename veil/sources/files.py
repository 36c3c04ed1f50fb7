"""Text result files: positional CSV reading with field-count checks, and concatenating
same-schema result files under one header.

Both are Spark file scans split by the cluster; nothing is read on the driver
except each file's header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# A quoted part of a reversed line. Quotes pair up from the line's end, and one left over opens its first part.
_QUOTED = r'"[^"]*(?:"|\z)'
# Column separator for reading a line whole: a character that never occurs in text files.
_WHOLE_LINE = "\u0001"


def read_positional_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Rows of the CSV files at ``path`` with fields named by position, plus ``accepted`` and ``file``.

    The first line of each file is a header whose names are not trusted and
    not used.  Each line is read whole. Its fields are counted by the commas
    outside quotes, then parsed with the CSV rules (quotes, doubled
    quotes). A row is accepted when it has exactly ``len(names)`` fields.
    Rejected rows keep what could be parsed.
    """
    lines = (
        spark.read.option("header", True)
        .option("sep", _WHOLE_LINE)
        .option("quote", "")
        .schema(StructType([StructField("line", StringType())]))
        .csv(path)
    )
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    unquoted = F.regexp_replace(F.reverse(F.coalesce(F.col("line"), F.lit(""))), _QUOTED, "")
    fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    parsed = F.from_csv(F.col("line"), ddl, {"mode": "PERMISSIVE", "escape": '"'})
    return lines.select(
        parsed.alias("r"), (fields == len(names)).alias("accepted"), F.input_file_name().alias("file")
    ).select(*[F.col(f"r.`{n}`").alias(n) for n in names], "accepted", "file")


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header line of one CSV file."""
    return spark.read.option("header", True).csv(path).columns


def union_result_files(spark: SparkSession, paths: list[str], out: str) -> DataFrame:
    """Concatenate CSV result files that share one header into ``out``; return the combined rows.

    Headers are compared first, and differing headers raise ValueError.
    ``out`` must be a new folder; an existing one makes the write fail.
    ``out`` gets one header file, named to sort first, plus headerless data
    parts written in parallel.  Concatenating the folder's files in name
    order gives one CSV with a single header.
    """
    if not paths:
        raise ValueError("no result files to combine")
    header = header_of(spark, paths[0])
    for p in paths[1:]:
        other = header_of(spark, p)
        if other != header:
            raise ValueError(f"header of {p} differs: {other} != {header}")
    schema = StructType([StructField(n, StringType()) for n in header])
    rows = spark.read.option("header", True).option("enforceSchema", True).schema(schema).csv(paths)
    # ``out`` must not exist yet: files already there are never replaced
    rows.write.mode("errorifexists").option("header", False).csv(f"{out}/data")
    spark.createDataFrame([tuple(header)], schema).coalesce(1).write.mode("errorifexists").option(
        "header", False
    ).csv(f"{out}/0-header")
    return spark.read.option("header", False).schema(schema).csv(f"{out}/data")


def typed_table(text_table: DataFrame, types: dict[str, str]) -> DataFrame:
    """The columns of a table delivered as text, each with its real type.

    Text that is no value of a number, time or date type, empty text included, becomes NULL instead of failing the load.
    Text columns keep what they hold. A column that the table lacks raises an error.
    """
    return text_table.select(
        *[F.col(name).alias(name) if kind == "string" else F.col(name).try_cast(kind).alias(name) for name, kind in types.items()]
    )
