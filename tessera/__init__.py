"""tessera: build and check a knowledge graph of genetic driver lines on Spark.

The library turns a snapshot of a normalised genetics database (entities,
typed links, synonyms, vocabulary tags) into curated tables, expands those
into graph statements, and runs hierarchy, release and quality jobs over the
statements and over vocabulary files given as functional-syntax lines.

Every operator is a function from DataFrames to DataFrames built from the
public DataFrame API, so Catalyst plans the joins and aggregations and the
same code runs on a laptop and on a cluster.

Layout:
  sources    readers and writers (Parquet tables, key lists, tab-separated
             text, functional-syntax axiom lines)
  functions  column-level helpers (identifier expansion, array helpers,
             size-checked broadcast, fixpoint loop)
  operators  table-level work (extract, curate, template, hierarchy,
             reasoning, modules, reports, checks, quality rules, ranges)
  plans      end-to-end jobs chaining the operators (curation, graph
             building, release, rebuild)
  streaming  checks run on vocabulary files as they arrive
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
