"""The build from source tables to graph statements.

Stages, each a function of the snapshot (:class:`tessera.sources.tables.Tables`):

1. extracts - combinations with their members and tools, expression
   alleles, listed alleles;
2. curation - combinations and standalone alleles with one label each,
   cleaned synonyms, tool evidence restricted to the tool-use subtree and a
   symbol, plus the violations that quarantined the rest;
3. template rows and graph statements.

Every stage is lazy; nothing is collected. :mod:`tessera.plans.rebuild`
runs the same stages writing each output table whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import config
from tessera.operators import curate as C
from tessera.operators import extract as X
from tessera.operators import template as TPL
from tessera.functions.fixpoint import cut
from tessera.operators.hierarchy import descendants, named_subclass_edges
from tessera.sources.axiom_lines import parse_axiom_lines
from tessera.sources.keys import clean_keys
from tessera.sources.tables import Tables

TOOL_VOCABULARY_SOURCE = "cv_mirror"
# Derived values that depend only on the vocabulary tables, shared between
# snapshots that differ in their feature rows.
VOCABULARY_MEMOS = ("vocabulary_axioms", "tool_subtree_terms", "relation_types", "tool_vocabulary_terms:FBcv")


def vocabulary_axioms(db: Tables) -> DataFrame:
    """The parsed ``owl_line`` vocabulary files, materialised once.

    Parsing is a wide, regex-heavy projection; storing its result in the
    checkpoint folder keeps it out of every downstream plan, so reports that
    join the axioms with themselves read stored rows instead of re-parsing.
    """
    return db.memo("vocabulary_axioms", lambda: cut(parse_axiom_lines(db.owl_line)))


def tool_subtree_terms(
    axioms: DataFrame, root: str = config.TOOL_USE_ROOT, source: str = TOOL_VOCABULARY_SOURCE
) -> DataFrame:
    """Every tool-use term at or below ``root`` (``FBcv:<accession>``).

    Walks named ``SubClassOf`` links of the vocabulary file downward from the
    root, which resolves through that file's ``obo`` prefix.
    """
    prefix, local = root.split(":", 1)
    edges = named_subclass_edges(axioms, [source])
    roots = (
        axioms.filter(F.col("source") == source)
        .select(F.concat("obo", F.lit(f"{prefix}_{local}")).alias("node"))
        .distinct()
    )
    nodes = descendants(edges, roots)
    acc = F.regexp_extract("node", rf"{prefix}_([^/#]+)$", 1)
    return nodes.filter(acc != "").select(F.concat(F.lit(f"{prefix}:"), acc).alias("term")).distinct()


def tool_term(iri: str, prefix: str = config.TOOL_VOCABULARY_DB) -> Column:
    """The identifier (``FBcv:<accession>``) of a vocabulary class; empty for classes of other vocabularies."""
    accession = F.regexp_extract(iri, rf"{prefix}_([^/#]+)$", 1)
    return F.when(accession != "", F.concat(F.lit(f"{prefix}:"), accession)).otherwise("")


def extra_keys(db: Tables) -> DataFrame:
    """Distinct trimmed keys of the hand-kept extra allele list."""
    return clean_keys(db.extra_key, "line")


def extracts(db: Tables) -> dict[str, DataFrame]:
    """The three extracts of one snapshot."""
    return {
        "combinations": X.extract_combinations(db),
        "expression_alleles": X.extract_expression_alleles(db),
        "listed_alleles": X.extract_listed_alleles(db, extra_keys(db)),
    }


def curate(
    combinations: DataFrame,
    expression_alleles: DataFrame,
    listed_alleles: DataFrame,
    subtree_terms: DataFrame,
) -> dict[str, DataFrame]:
    """Curated combinations, curated alleles and all curation violations."""
    combos, combo_violations = C.curate_combinations(combinations, subtree_terms)
    alleles, allele_violations = C.curate_alleles(expression_alleles, listed_alleles, combinations)
    return {
        "curated_combinations": combos,
        "curated_alleles": alleles,
        "violations": combo_violations.unionByName(allele_violations).distinct(),
    }


def curated(db: Tables) -> dict[str, DataFrame]:
    """Extract and curate one snapshot.

    The combination extract is stored, because curation reads it in several
    branches (rules, quarantine, clean-up). The allele extracts are read once.
    """
    ex = extracts(db)
    ex["combinations"] = cut(ex["combinations"])
    terms = db.memo("tool_subtree_terms", lambda: cut(tool_subtree_terms(vocabulary_axioms(db))))
    return curate(ex["combinations"], ex["expression_alleles"], ex["listed_alleles"], terms)


def template(db: Tables) -> DataFrame:
    """The template table of one snapshot."""
    cur = curated(db)
    return TPL.template_rows(cur["curated_combinations"], cur["curated_alleles"])


def driver_graph(db: Tables) -> tuple[DataFrame, DataFrame]:
    """Distinct graph statements of one snapshot, and the rejected identifiers.

    The template is stored first. Each of its rows becomes about ten statements, and tasks
    that also held the joins and sorts of curation would need the memory for both at once.
    """
    return TPL.template_statements(cut(template(db)))


def accessioned_before(db: Tables, cutoff: str) -> Tables:
    """The snapshot as it was before ``cutoff``: later (or undated) features absent."""
    feature = db.feature.filter(F.col("timeaccessioned") < F.to_timestamp(F.lit(cutoff)))
    return db.with_table("feature", feature, keep=VOCABULARY_MEMOS)
