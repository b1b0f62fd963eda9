"""CSV export of stored tables, checked by reading the files back.

Spark's CSV writer prints large doubles in exponent form, escapes quotes with
a backslash and trims blanks by default.  Exports here render every value as
text first: doubles in plain decimal notation, dates as ``yyyy-MM-dd``,
timestamps with microseconds, booleans as ``true``/``false``.  Fields holding
a comma, quote or line break are double-quoted with inner quotes doubled;
null is an empty field and the empty string is ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
# What a quoted empty field reads as, before it becomes the empty string again;
# an unquoted empty field reads as null.
_EMPTY_MARK = "\u0000empty\u0000"

# An export file is read back whole by one task, so its length does not grow with the table.
ROWS_PER_FILE = 500_000

# Level 5 of 9 makes order files a quarter smaller than the fastest level; higher ones gain little more.
GZIP_LEVEL = "FIVE"

_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def plain_decimal(s: Column) -> Column:
    """The text of a double without its exponent; it reads back to the same double."""
    parts = r"^(-?)(\d+)\.?(\d*)E(-?\d+)$"
    sign, whole = F.regexp_extract(s, parts, 1), F.regexp_extract(s, parts, 2)
    digits = F.concat(whole, F.regexp_replace(F.regexp_extract(s, parts, 3), "0+$", ""))
    point = F.length(whole) + F.regexp_extract(s, parts, 4).try_cast("int")
    moved = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits)), F.lit(".0")))
             .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, F.length(digits)))))
    return F.when(s.contains("E"), F.concat(sign, moved)).otherwise(s)


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as its CSV text.

    All doubles go through one conversion over an array of them: a copy of its code for each
    column would be too long for Spark to compile.  Only rows with an exponent need it.
    """
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    texts = "_".join(["texts", *df.columns])  # no column has this name
    if doubles:
        printed = [F.col(f"`{c}`").cast("string") for c in doubles]
        df = df.withColumn(texts, F.when(F.concat_ws("", *printed).contains("E"), F.transform(F.array(*printed), plain_decimal))
                           .otherwise(F.array(*printed)))
    cols = []
    for f in df.schema.fields:
        if f.name == texts:
            continue
        c = F.col(f"`{f.name}`")
        t = f.dataType
        if f.name in doubles:
            c = F.get(f"`{texts}`", F.lit(doubles.index(f.name)))
        elif isinstance(t, T.BooleanType):
            c = F.when(c, "true").when(~c, "false")
        elif isinstance(t, T.DateType):
            c = F.date_format(c, DATE_FORMAT)
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, TIMESTAMP_FORMAT)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the CSV export at ``path``.

    The first file holds the header line and the others the rows, so the files in
    name order are one CSV text with one header, however large the table is.  The
    files are gzipped, as the plain text takes many times the table's room; joined
    in name order they are one gzip file of the whole text.
    """
    header = df.sparkSession.createDataFrame([tuple(df.columns)], ", ".join(f"`{c}` string" for c in df.columns))
    # An empty string is written as "" so that it reads back apart from null.
    (header.coalesce(1).union(as_text(df)).write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("compression", "gzip").option("zlib.compress.level", GZIP_LEVEL).option("maxRecordsPerFile", rows_per_file)
     .option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back, checking its header line against the schema."""
    # Quoted values may hold line breaks, so records can span lines; each
    # export file is then read whole, by its own task.
    text = (spark.read.options(**_CSV_OPTIONS)
            .option("multiLine", "true")
            .option("emptyValue", _EMPTY_MARK)
            .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
            .csv(path))
    first = F.col("_metadata.file_name").startswith("part-00000")
    header = text.where(first).collect()
    if [tuple(r) for r in header] != [tuple(schema.names)]:
        raise ValueError(f"the export at {path} has the header {header}, not {schema.names}")
    text = text.where(~first)
    cols = []
    for f in schema.fields:
        raw = F.col(f"`{f.name}`")
        c = F.when(raw == F.lit(_EMPTY_MARK), F.lit("")).otherwise(raw)
        t = f.dataType
        if isinstance(t, T.BooleanType):
            c = F.when(c == "true", True).when(c == "false", False)
        elif isinstance(t, T.DateType):
            c = F.to_date(c, DATE_FORMAT)
        elif isinstance(t, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT))
        elif isinstance(t, T.TimestampType):
            c = F.to_timestamp(c, TIMESTAMP_FORMAT)
        else:
            c = c.cast(t)
        cols.append(c.alias(f.name))
    return text.select(*cols)


def _row_hash(df: DataFrame):
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")


def verify_export(table: DataFrame, path: str, rows: int | None = None) -> int:
    """Check that the CSV export at ``path`` reads back to ``table`` value for value.

    Returns the number of rows read back.  The check is one aggregate over the
    table and its read-back export together: per side, the row count and an
    order-insensitive sum of row hashes must cancel out.  No shuffle, one
    scan of each side.
    """
    if rows is None:
        rows = table.count()
    back = read_csv(table.sparkSession, path, table.schema)
    both = (table.select(_row_hash(table).alias("h"), F.lit(1).alias("s"))
            .unionByName(back.select(_row_hash(back).alias("h"), F.lit(-1).alias("s"))))
    check = both.agg(F.sum(F.col("h") * F.col("s")).alias("h"), F.sum("s").alias("n"),
                     F.count_if(F.col("s") < 0).alias("back")).first()
    # Sums over no rows are null: an empty table and an empty export agree.
    if (check["h"] or 0) != 0 or (check["n"] or 0) != 0 or check["back"] != rows:
        raise AssertionError(f"CSV export at {path} does not read back to the table")
    return rows


def export_table(table: DataFrame, path: str, rows: int | None = None, verify: bool = False) -> int:
    """Export a stored table as CSV; returns the number of rows written.

    With ``verify`` the export is read back and compared with the table, which
    costs a second scan of both; scheduled refreshes skip it and the export
    job (and the tests) run it.
    """
    if rows is None:
        rows = table.count()
    write_csv(table, path)
    return verify_export(table, path, rows) if verify else rows


def export_and_verify(table: DataFrame, path: str, rows: int | None = None) -> int:
    """Export a stored table as CSV and check that it reads back value for value."""
    return export_table(table, path, rows, verify=True)
