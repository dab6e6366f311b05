"""Tab-separated text: write extracts and reports, read them back.

Lists are joined with ``|`` on write (an empty list is an empty cell) and
split on read. Only an empty cell is missing: texts such as ``NA`` or
``null`` stay text, and cells are never trimmed. Quoting uses ``"`` with
doubled quotes, which is what spreadsheet tools and pandas expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIST_SEP = "|"

_CSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_text_columns(df: DataFrame, sep: str = LIST_SEP) -> DataFrame:
    """Join every string-array column with ``sep`` (empty list -> NULL)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.nullif(F.array_join(F.col(f.name), sep), F.lit("")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", list_sep: str = LIST_SEP) -> None:
    """Write ``df`` as headered, quoted, delimited text to the new folder ``path``."""
    opts = dict(_CSV_OPTIONS, sep=sep, emptyValue="", nullValue="")
    to_text_columns(df, list_sep).write.options(**opts).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   list_sep: str = LIST_SEP) -> DataFrame:
    """Read delimited text with a declared schema; array columns are split on ``list_sep``.

    An empty cell is NULL for scalars and an empty list for arrays.
    """
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType, True)
         for f in schema.fields]
    )
    # Quoted cells may hold line breaks (names from the source do), so files
    # are parsed whole rather than split at line boundaries; the writer
    # produces one file per task, so reading stays parallel across files.
    opts = dict(_CSV_OPTIONS, sep=sep, nullValue="", emptyValue="", mode="FAILFAST", multiLine="true")
    raw = spark.read.options(**opts).schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            c = F.col(f.name)
            cols.append(
                F.when(c.isNull() | (c == ""), F.array().cast(f.dataType))
                .otherwise(F.split(c, "\\" + list_sep if list_sep in "|.^$*+?()[]{}\\" else list_sep))
                .alias(f.name)
            )
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)
