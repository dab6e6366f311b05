"""Run the whole build writing every stage as a table, safe to rerun after a stop.

Every run writes to a new folder of its own, and each stage reads the written
table of the stage before, so:

* nothing that a stopped run left behind can mix with a later run's tables, and no
  run removes files it didn't make;
* each stage starts from stored Parquet, which cuts the plan lineage, and a
  lost executor only recomputes the stage it was working on.

A run is complete once its ``graph`` table is, which is written last.

Outputs, in order: combinations, expression_alleles, listed_alleles,
curated_combinations, curated_alleles, violations, template, graph_rejects
and graph.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.operators import template as TPL
from tessera.plans import build as B
from tessera.sources.sinks import read_written, write_table
from tessera.sources.tables import Tables

STAGES = (
    "combinations",
    "expression_alleles",
    "listed_alleles",
    "curated_combinations",
    "curated_alleles",
    "violations",
    "template",
    "graph_rejects",
    "graph",
)


def rebuild(db: Tables, out_dir: str) -> DataFrame:
    """Build every stage of ``db`` into ``out_dir/run-<id>/<stage>`` and return the graph table."""
    spark = db.spark
    out = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        write_table(df, path)
        return read_written(spark, path)

    ex = B.extracts(db)
    combos = save("combinations", ex["combinations"])
    expression = save("expression_alleles", ex["expression_alleles"])
    listed = save("listed_alleles", ex["listed_alleles"])
    terms = B.tool_subtree_terms(B.vocabulary_axioms(db))
    cur = B.curate(combos, expression, listed, terms)
    curated_combos = save("curated_combinations", cur["curated_combinations"])
    curated_alleles = save("curated_alleles", cur["curated_alleles"])
    save("violations", cur["violations"])
    template = save("template", TPL.template_rows(curated_combos, curated_alleles))
    graph, rejects = TPL.template_statements(template)
    save("graph_rejects", rejects)
    return save("graph", graph)
