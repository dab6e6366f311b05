"""Small helpers shared by the tests."""

from __future__ import annotations

import duckdb

SOURCE_TABLES = (
    "feature", "feature_relationship", "synonym_entry", "feature_synonym", "feature_cvterm",
    "feature_expression", "extra_key", "cvterm", "dbxref", "xref_db", "owl_line", "id_range",
)


def norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted plain tuples."""
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(location: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the Parquet tables of ``location``."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(norm(v) for v in r) for r in out), key=repr)


def lines_df(spark, text: str, source: str = "test"):
    """A line table (source, line_no, text) from a block of text."""
    data = [(source, i + 1, line) for i, line in enumerate(text.strip("\n").split("\n"))]
    return spark.createDataFrame(data, "source string, line_no long, text string")
