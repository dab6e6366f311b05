"""Named jobs over one snapshot folder: each is ``fn(spark, location) -> DataFrame``.

``location`` is a folder holding one Parquet dataset per source table
(``feature.parquet``, ``owl_line.parquet``, ...). Every job reads the
tables it needs with their declared schemas and returns a lazy DataFrame;
nothing is collected. Jobs that store their result (the rebuild, the
tab-separated round trip) write under the session's checkpoint folder
(``spark.checkpoint.dir``), which clusters point at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import config
from tessera.functions.fixpoint import cut, ensure_checkpoint_dir
from tessera.operators import coverage as COV
from tessera.operators import curate as C
from tessera.operators import diff as D
from tessera.operators import extract as X
from tessera.operators import graph as G
from tessera.operators import inference as INF
from tessera.operators.audit import audit_delimited as audit_files
from tessera.operators.hierarchy import named_subclass_edges, transitive_closure
from tessera.operators.ranges import overlapping_ranges
from tessera.operators.repair import replace_obsolete_terms as repair_axioms
from tessera.plans import build as B
from tessera.plans import gates
from tessera.plans.rebuild import rebuild
from tessera.sources.axiom_lines import distinct_lines, parse_axiom_lines, prefix_table
from tessera.sources.delimited import read_delimited, write_delimited
from tessera.sources.tables import read_tables

# Snapshot date of the older release compared by release_diff.
OLD_RELEASE_CUTOFF = "2020-01-01 00:00:00"


def _db(spark: SparkSession, location: str):
    return read_tables(spark, location)


def _ax(spark: SparkSession, location: str) -> DataFrame:
    return B.vocabulary_axioms(_db(spark, location))


def _merged(spark: SparkSession, location: str) -> DataFrame:
    """The parsed lines of the vocabularies and of all further modules."""
    return cut(parse_axiom_lines(_merged_lines(spark, location)))


def _merged_lines(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location)
    return db.owl_line.unionByName(db.module_line)


def _closure(ax: DataFrame) -> DataFrame:
    return transitive_closure(named_subclass_edges(ax))


def _work_dir(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tessera-{job}-{uuid.uuid4().hex}"


# Extracts -----------------------------------------------------------------

def live_entities(spark: SparkSession, location: str, prefix: str = config.ALLELE, mode: str = "contains") -> DataFrame:
    """Non-obsolete features of one kind with prefixed IDs."""
    return X.live_entities(_db(spark, location).feature, prefix, mode)


def typed_links(spark: SparkSession, location: str, relations=config.TOOL_RELATIONS) -> DataFrame:
    """Links whose type is one of the given relation names."""
    db = _db(spark, location)
    return X.typed_links(db.feature_relationship, db.cvterm, relations)


def combination_memberships(spark: SparkSession, location: str) -> DataFrame:
    """Live combination to live allele pairs."""
    return X.combination_memberships(_db(spark, location))


def entity_synonyms(spark: SparkSession, location: str) -> DataFrame:
    """Every feature with its sorted distinct synonyms."""
    return X.entity_synonyms(_db(spark, location))


def tool_vocabulary_terms(spark: SparkSession, location: str) -> DataFrame:
    """Tool-use vocabulary terms attached to each feature."""
    return X.tool_vocabulary_terms(_db(spark, location))


def direct_allele_tools(spark: SparkSession, location: str) -> DataFrame:
    """Tools linked directly to each feature, with their terms."""
    return X.direct_allele_tools(_db(spark, location))


def indirect_allele_tools(spark: SparkSession, location: str) -> DataFrame:
    """Tools reached through associated_with, producedby and a tool relation."""
    return X.indirect_allele_tools(_db(spark, location))


def extract_combinations(spark: SparkSession, location: str) -> DataFrame:
    """The combination extract."""
    return X.extract_combinations(_db(spark, location))


def extract_expression_alleles(spark: SparkSession, location: str) -> DataFrame:
    """The expression allele extract."""
    return X.extract_expression_alleles(_db(spark, location))


def read_extra_keys(spark: SparkSession, location: str) -> DataFrame:
    """Distinct keys of the hand-kept extra allele list."""
    return B.extra_keys(_db(spark, location))


def extract_listed_alleles(spark: SparkSession, location: str) -> DataFrame:
    """The listed allele extract."""
    db = _db(spark, location)
    return X.extract_listed_alleles(db, B.extra_keys(db))


# Curation -----------------------------------------------------------------

def _extracts(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return B.extracts(_db(spark, location))


def standalone_alleles(spark: SparkSession, location: str) -> DataFrame:
    """Expression and listed alleles that belong to no combination."""
    ex = _extracts(spark, location)
    return C.standalone_alleles(ex["expression_alleles"], ex["listed_alleles"], ex["combinations"])


def undersized_combinations(spark: SparkSession, location: str) -> DataFrame:
    """Combinations with exactly one live member."""
    return C.undersized_combinations(extract_combinations(spark, location))


def multi_label_entities(spark: SparkSession, location: str) -> DataFrame:
    """Combinations, members and standalone alleles with more than one name."""
    ex = _extracts(spark, location)
    alone = C.standalone_alleles(ex["expression_alleles"], ex["listed_alleles"], ex["combinations"])
    return C.multi_label_entities(ex["combinations"], alone)


def drop_label_synonym(spark: SparkSession, location: str) -> DataFrame:
    """Synonym lists without the entity's own label."""
    return C.drop_label_synonym(extract_combinations(spark, location))


def rewrite_intersection_labels(spark: SparkSession, location: str) -> DataFrame:
    """Combination labels and synonyms with INTERSECTION spelled as the sign."""
    return C.rewrite_intersection_labels(extract_combinations(spark, location))


def merge_tool_evidence(spark: SparkSession, location: str) -> DataFrame:
    """Direct then indirect tools and terms in one list each."""
    return C.merge_tool_evidence(extract_combinations(spark, location))


def tool_subtree_terms(spark: SparkSession, location: str) -> DataFrame:
    """Every tool-use term at or below the subtree root."""
    return B.tool_subtree_terms(_ax(spark, location))


def restrict_terms_to_subtree(spark: SparkSession, location: str) -> DataFrame:
    """Merged terms kept only under the tool-use root."""
    db = _db(spark, location)
    merged = C.merge_tool_evidence(X.extract_combinations(db))
    return C.restrict_to_subtree(merged, B.tool_subtree_terms(B.vocabulary_axioms(db)))


def choose_combination_symbol(spark: SparkSession, location: str) -> DataFrame:
    """Each combination's symbol chosen from its cleaned synonyms."""
    return C.choose_combination_symbol(extract_combinations(spark, location))


def curate_combinations(spark: SparkSession, location: str) -> DataFrame:
    """Curated combination rows (failing combinations quarantined)."""
    return B.curated(_db(spark, location))["curated_combinations"]


def curate_alleles(spark: SparkSession, location: str) -> DataFrame:
    """Curated standalone alleles."""
    return B.curated(_db(spark, location))["curated_alleles"]


def curation_violations(spark: SparkSession, location: str) -> DataFrame:
    """Every integrity failure found while curating."""
    return B.curated(_db(spark, location))["violations"]


def tool_combination_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per tool: curated combinations and member alleles using it."""
    return C.tool_combination_counts(curate_combinations(spark, location))


def tool_use_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per tool-use term: its labels and the curated combinations and alleles it covers, narrower terms included."""
    db = _db(spark, location)
    ax = B.vocabulary_axioms(db).filter(F.col("source") == B.TOOL_VOCABULARY_SOURCE)
    edges = named_subclass_edges(ax)
    above = transitive_closure(edges).select(
        B.tool_term("descendant").alias("term"), B.tool_term("ancestor").alias("ancestor")).filter("term != '' and ancestor != ''")
    labels = ax.filter((F.col("kind") == "annotation") & (F.col("predicate") == config.RDFS_LABEL) & (F.col("object_kind") == "literal"))
    labels = labels.select(B.tool_term("subject").alias("term"), F.col("object").alias("label"))
    return COV.tool_use_counts(B.curated(db)["curated_combinations"], B.tool_subtree_terms(ax), above, labels)


def unreleased_combinations(spark: SparkSession, location: str) -> DataFrame:
    """Every live combination that curation left out, with the reasons and suspicious relation names."""
    db = _db(spark, location)
    extract = cut(X.extract_combinations(db))
    curated, violations = C.curate_combinations(extract, cut(B.tool_subtree_terms(B.vocabulary_axioms(db))))
    return COV.unreleased_combinations(db.feature, db.feature_relationship, db.cvterm, extract, curated, cut(violations))


# Graph building -----------------------------------------------------------

def build_template_rows(spark: SparkSession, location: str) -> DataFrame:
    """The template table."""
    return B.template(_db(spark, location))


def build_driver_graph(spark: SparkSession, location: str) -> DataFrame:
    """Distinct graph statements generated from the template."""
    return B.driver_graph(_db(spark, location))[0]


def release_diff(spark: SparkSession, location: str, cutoff: str = OLD_RELEASE_CUTOFF) -> DataFrame:
    """Statements added and removed since the release built from features accessioned before ``cutoff``."""
    db = _db(spark, location)
    new = B.driver_graph(db)[0]
    old = B.driver_graph(B.accessioned_before(db, cutoff))[0]
    return D.release_diff(cut(old), cut(new))


def rebuild_after_stop(spark: SparkSession, location: str) -> DataFrame:
    """Run the whole build writing each stage whole; returns the graph table."""
    return rebuild(_db(spark, location), _work_dir(spark, "build"))


_LIST = T.ArrayType(T.StringType())
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("combo_id", T.StringType()),
        T.StructField("combo_name", _LIST),
        T.StructField("combo_synonyms", _LIST),
        T.StructField("allele_id", T.StringType()),
        T.StructField("allele_name", _LIST),
        T.StructField("allele_synonyms", _LIST),
        T.StructField("direct_tool_id", _LIST),
        T.StructField("direct_tool_fbcv", _LIST),
        T.StructField("indirect_tool_id", _LIST),
        T.StructField("indirect_tool_fbcv", _LIST),
    ]
)


def read_delimited_extract(spark: SparkSession, location: str) -> DataFrame:
    """The combination extract written as tab-separated text and read back."""
    path = _work_dir(spark, "extract-tsv")
    write_delimited(extract_combinations(spark, location), path)
    back = read_delimited(spark, path, EXTRACT_SCHEMA)
    return back.select("combo_id", "combo_name", "allele_id", "allele_name")


def id_range_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of overlapping identifier ranges."""
    return overlapping_ranges(_db(spark, location).id_range)


# Vocabulary graph ---------------------------------------------------------

def term_closure(spark: SparkSession, location: str) -> DataFrame:
    """All ancestor pairs over named subclass links, with shortest depth."""
    return _closure(_ax(spark, location)).select("descendant", "ancestor", F.col("depth").cast("int"))


def infer_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    """Nearest superclasses that follow from all vocabularies and modules."""
    ax = _merged(spark, location)
    return INF.infer_hierarchy(ax, INF.below(ax))


def import_seeds(spark: SparkSession, location: str) -> DataFrame:
    """``term`` IRIs the driver graph needs from the vocabularies.

    The curated tool-use terms and the allele parent class, given as CURIEs
    (``FBcv:0006036``), are matched to the declared vocabulary entities
    whose IRI ends in the OBO form of the CURIE (``<base>FBcv_0006036``).
    """
    db = _db(spark, location)
    curated = B.curated(db)["curated_combinations"]
    curies = curated.select(F.explode("tool_fbcv").alias("curie")).unionByName(
        spark.createDataFrame([(config.ALLELE_PARENT,)], "curie string")
    ).distinct()
    ax = B.vocabulary_axioms(db)
    entities = ax.filter(F.col("kind") == "declaration").select(F.col("subject").alias("term"), "obo").distinct()
    local = F.substring_index(F.col("term"), "/", -1)
    obo_curie = F.regexp_replace(local, "^([A-Za-z][A-Za-z0-9]*)_", "$1:")
    named = entities.filter(F.col("term").startswith(F.col("obo"))).select("term", obo_curie.alias("curie"))
    return named.join(curies, "curie").select("term").distinct()


# IRI of the import module and the base of its dated version IRIs.
IMPORTS_IRI = "https://example.org/ontology/imports/merged_import.owl"


def _declared_bases(spark: SparkSession, location: str, prefix: str) -> list[str]:
    """Every namespace that a vocabulary or module declares for ``prefix``."""
    declared = prefix_table(distinct_lines(_merged_lines(spark, location)))
    return sorted(r["base"] for r in declared.filter(F.col("name") == prefix).select("base").distinct().collect())


# Default release IRI and the base its dated version IRIs sit under.
RELEASE_IRI = "https://example.org/ontology/drivers.owl"
RELEASE_VERSION_BASE = "https://example.org/ontology/releases/"


RELEASE_VARIANTS = ("full", "base", "primary", "cedar")


def audit_delimited(spark: SparkSession, location: str) -> DataFrame:
    """Faulty lines of the combination extract written as tab-separated text."""
    path = _work_dir(spark, "audit-tsv")
    write_delimited(extract_combinations(spark, location), path)
    return audit_files(spark, [path])


def owned_bases(spark: SparkSession, location: str, prefix: str = "ext") -> list[str]:
    """Every namespace that a vocabulary file declares for ``prefix``."""
    declared = prefix_table(distinct_lines(_db(spark, location).owl_line))
    return sorted(r["base"] for r in declared.filter(F.col("name") == prefix).select("base").distinct().collect())


# Checks -------------------------------------------------------------------


def release_gates(spark: SparkSession, location: str) -> DataFrame:
    """Every release gate with its number of findings."""
    findings = gates.gate_findings(_merged(spark, location), _db(spark, location).id_range)
    return gates.gate_summary(findings).withColumnRenamed("check", "gate")


# Quality rules ------------------------------------------------------------
