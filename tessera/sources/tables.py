"""Source tables of the genetics database, read with declared schemas.

Each table is one Parquet dataset named after the table under a common
location. Declared schemas mean a drifted file fails loudly instead of
silently changing types, and only the columns a plan uses are read (the
scans prune columns and push filters into the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, B, I, TS = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "feature": _schema(
        ("feature_id", L), ("uniquename", S), ("name", S), ("type_id", L),
        ("is_obsolete", B), ("is_analysis", B), ("timeaccessioned", TS), ("timelastmodified", TS),
    ),
    "feature_relationship": _schema(
        ("feature_relationship_id", L), ("subject_id", L), ("object_id", L), ("type_id", L),
        ("rank", I), ("value", S),
    ),
    "synonym_entry": _schema(("synonym_id", L), ("name", S), ("type_id", L), ("synonym_sgml", S)),
    "feature_synonym": _schema(
        ("feature_synonym_id", L), ("synonym_id", L), ("feature_id", L), ("pub_id", L),
        ("is_current", B), ("is_internal", B),
    ),
    "feature_cvterm": _schema(
        ("feature_cvterm_id", L), ("feature_id", L), ("cvterm_id", L), ("pub_id", L),
        ("is_not", B), ("rank", I),
    ),
    "feature_expression": _schema(
        ("feature_expression_id", L), ("expression_id", L), ("feature_id", L), ("pub_id", L),
    ),
    "extra_key": _schema(("line", S)),
    "cvterm": _schema(
        ("cvterm_id", L), ("cv_id", L), ("name", S), ("definition", S), ("dbxref_id", L),
        ("is_obsolete", I), ("is_relationshiptype", I),
    ),
    "dbxref": _schema(("dbxref_id", L), ("db_id", L), ("accession", S), ("version", S), ("description", S)),
    "xref_db": _schema(("db_id", L), ("name", S), ("description", S), ("urlprefix", S)),
    "owl_line": _schema(("source", S), ("line_no", L), ("text", S)),
    "module_line": _schema(("source", S), ("line_no", L), ("text", S)),
    "id_range": _schema(
        ("range_id", L), ("owner", S), ("lo", L), ("hi", L), ("lo_inclusive", B), ("hi_inclusive", B),
    ),
}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table ``<location>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


class Tables:
    """The source tables of one snapshot, read lazily with declared schemas.

    ``overrides`` replaces named tables with derived DataFrames, so a whole
    job can run over a filtered snapshot (for example an older release that
    only knows the entities accessioned before a date).
    """

    def __init__(self, spark: SparkSession, location: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.overrides = dict(overrides or {})
        self._memo: dict[str, object] = {}

    def memo(self, key: str, build):
        """Build a derived value once per snapshot object and reuse it.

        Used for lookups whose construction runs a small job (a size check
        before a broadcast, a hot-key count), so one query plans them once.
        """
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.location, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def with_table(self, name: str, df: DataFrame, keep: tuple[str, ...] = ()) -> "Tables":
        """A copy of this snapshot with table ``name`` replaced by ``df``.

        Memoised values named in ``keep`` (those that do not depend on the
        replaced table) are shared with the copy.
        """
        out = Tables(self.spark, self.location, {**self.overrides, name: df})
        out._memo = {k: v for k, v in self._memo.items() if k in keep}
        return out


def read_tables(spark: SparkSession, location: str) -> Tables:
    """All source tables under ``location`` (each read on first use)."""
    return Tables(spark, location)
