"""Reading CSV folders with a declared schema, or with types found from their values.

Fields holding commas or quotes are enclosed in double quotes with inner quotes doubled, so the
reader sets ``escape='"'`` (the Spark default, a backslash, would cut names such as
'Doe, Mr. "Jack"'). The header is checked against the declared schema instead of being trusted, empty
unquoted fields read as NULL, and rows that do not fit the schema are counted and set aside in a
quarantine folder rather than silently loaded with NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.sources.versioned import new_work_root

CORRUPT = "_unparsed_row"
#: Stands for NULL while parsing. It can't be empty, else empty text in quotes would read as NULL too.
MISSING = "\x00missing"
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_checked(spark: SparkSession, path: str, schema: StructType,
                     quarantine_path: str | None = None) -> tuple[DataFrame, int]:
    """Rows of the CSV folder ``path`` that fit ``schema``, and the number of rows that did not.

    Rows that do not fit are written to ``quarantine_path`` (as raw text) when it is given.
    """
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    parsed = (spark.read.schema(with_corrupt).option("header", True).option("enforceSchema", False)
              .option("escape", '"').option("mode", "PERMISSIVE")
              .option("multiLine", True).option("nullValue", MISSING).options(**KEEP_SPACES)
              .option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    root = new_work_root(spark, "parsed_csv")
    parsed.write.parquet(root)  # Spark can't count bad rows without parsing all columns, so keep what it has parsed
    parsed = spark.read.schema(with_corrupt).parquet(root)
    bad = parsed.filter(F.col(CORRUPT).isNotNull())
    n_bad = bad.count()
    if quarantine_path and n_bad:
        bad.select(CORRUPT).write.mode("errorifexists").text(quarantine_path)
    good = parsed.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    return good, n_bad


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with header in the layout :func:`read_csv_checked` expects."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').options(**KEEP_SPACES).csv(path)


#: Numbers without leading zeros, since 007 is a code.
WHOLE, NUMBER = r"^-?(0|[1-9][0-9]*)$", r"^-?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TYPES = ["string", "bigint", "double", "string"]


def named(column: str) -> Column:
    """The column of this very name, whatever characters it has."""
    return F.col("`" + column.replace("`", "``") + "`")


def column_types(texts: DataFrame) -> list[tuple[str, str, int]]:
    """Name, type and number of empty fields of each column of ``texts``, whose columns all are strings.

    Each value asks for a type: 1 bigint, 2 double, 3 string, or 0 if it is empty. The widest of a column fits all its
    values. One aggregate over all files finds it, so the order of files doesn't matter, nor where a deciding value is.
    """
    def width(c: str) -> Column:
        value = named(c)
        number = value.rlike(NUMBER) & (F.abs(value.try_cast("double")) < float("inf"))
        return F.when(value.isNull() | (value == ""), 0).when(value.rlike(WHOLE) & value.try_cast("bigint").isNotNull(), 1).when(number, 2).otherwise(3)

    widths = texts.select(*[width(c).alias(f"w{i}") for i, c in enumerate(texts.columns)])
    found = widths.agg(*[f(f"w{i}") for i in range(len(texts.columns)) for f in (F.max, lambda w: F.count_if(F.col(w) == 0))]).first()
    return [(c, TYPES[found[2 * i] or 0], found[2 * i + 1]) for i, c in enumerate(texts.columns)]


def load_csv_folder(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Load a CSV folder without a known schema into a Parquet table at ``table_path``.

    Columns are bigint, double or string, as narrow as all values allow; a column without any value is a string.
    Strings stay as they are, also empty ones. All files must have the same header. Returns the columns found:
    position (from 1), column_name, data_type and empty_fields, the number of rows without a value.
    """
    options = {"header": True, "escape": '"', "multiLine": True, "nullValue": MISSING, **KEEP_SPACES}
    names = spark.read.options(**options).csv(path).columns
    every = StructType([StructField(c, StringType(), True) for c in names])
    texts = spark.read.schema(every).options(**options, enforceSchema=False, mode="FAILFAST").csv(path)
    found = column_types(texts)
    # Empty text has no number, so it becomes null in a column of numbers.
    typed = [named(c) if kind == "string" else named(c).try_cast(kind).alias(c) for c, kind, _ in found]
    texts.select(*typed).write.parquet(table_path)
    rows = [(i, *column) for i, column in enumerate(found, 1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, empty_fields bigint")
