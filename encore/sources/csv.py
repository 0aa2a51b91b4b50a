"""CSV extracts that round-trip exactly.

Files always start with a header line.  Nulls are written as empty
unquoted fields and empty text as ``""``; quotes are doubled; leading and
trailing spaces are kept; values may span lines.  Reading with the same
conventions and a declared schema returns the rows unchanged (zip codes
keep their leading zeros because the schema says ``string``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Marker the reader maps to null; an unquoted empty field reads as this.
_NULL_MARK = "\u0000null\u0000"

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
    # Since values may span lines, a file is read by one task; so no file may grow with the table.
    "maxRecordsPerFile": "250000",
}
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
    "nullValue": _NULL_MARK, "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write CSV files with a header line to the folder ``path``."""
    df.write.options(**WRITE_OPTIONS).mode(mode).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files; without a schema every column is text."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
