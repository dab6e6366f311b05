"""Extract entities, synonyms and multi-hop tool links from the source tables.

The three extracts of the build are:

* :func:`extract_combinations` - one row per live combination and live
  member allele, with names, synonyms and the tools the allele carries,
  directly or through an insertion and a construct, with the tools'
  vocabulary terms;
* :func:`extract_expression_alleles` - live alleles associated with a live
  feature that has an expression record;
* :func:`extract_listed_alleles` - the entities named in a hand-kept key
  list.

Plan shape. Each one-to-many branch (names, synonyms, direct tools,
indirect tools) is reduced to one row per entity *before* it is joined to
the membership pairs, so the branches never multiply each other and no
``DISTINCT`` has to undo a fan-out. Every list is a sorted ``collect_set``
(one shuffle, no expand). Dimension tables (relation names, vocabulary
terms) are broadcast after a size check; growing tables are shuffled on
their join keys, and the tool join isolates heavily linked tools (one tool
can be the object of a tenth of all links) so no single task receives them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import config
from tessera.functions.arrays import sorted_set
from tessera.functions.fixpoint import cut
from tessera.functions.joins import checked_broadcast, hot_keys, split_hot_keys
from tessera.sources.tables import Tables

# Bound on dimension tables broadcast to every task (vocabulary sized).
DIMENSION_ROWS = 1_000_000
# A tool linked from at least this many rows is handled as a hot key.
HOT_LINK_ROWS = 100_000


def kind_filter(uniquename: Column, prefix: str, mode: str = "contains") -> Column:
    """Uniquename test for one entity kind.

    ``contains``: the prefix followed by at least one more character,
    anywhere in the text. ``starts``: the text starts with the prefix (the
    prefix alone qualifies). Both are case-sensitive and untrimmed.
    """
    if mode == "contains":
        return uniquename.contains(prefix) & uniquename.rlike("(?s)" + re.escape(prefix) + ".")
    if mode == "starts":
        return uniquename.startswith(prefix)
    raise ValueError(f"unknown mode {mode!r}")


def live_features(feature: DataFrame, prefix: str, mode: str = "contains") -> DataFrame:
    """Non-obsolete feature rows of one kind (all columns)."""
    return feature.filter(~F.col("is_obsolete") & kind_filter(F.col("uniquename"), prefix, mode))


def live_entities(feature: DataFrame, prefix: str = config.ALLELE, mode: str = "contains") -> DataFrame:
    """``feature_id, id, name`` of live features of one kind; id is prefixed."""
    return live_features(feature, prefix, mode).select(
        "feature_id",
        F.concat(F.lit(config.ENTITY_ID_PREFIX), F.col("uniquename")).alias("id"),
        "name",
    )


def relation_types(cvterm: DataFrame, relations: Iterable[str]) -> DataFrame:
    """``type_id, relation`` for cvterms whose name is exactly one of ``relations``."""
    rel = list(relations)
    return checked_broadcast(
        cvterm.filter(F.col("name").isin(rel)).select(
            F.col("cvterm_id").alias("type_id"), F.col("name").alias("relation")
        ),
        DIMENSION_ROWS,
    )


def typed_links(
    feature_relationship: DataFrame,
    cvterm: DataFrame,
    relations: Iterable[str] = config.TOOL_RELATIONS,
) -> DataFrame:
    """Links whose type name is exactly one of ``relations`` (rank repeats kept)."""
    return feature_relationship.join(relation_types(cvterm, relations), "type_id").select(
        "feature_relationship_id", "subject_id", "object_id", "relation"
    )


EXTRACT_RELATIONS = (config.PARTIALLY_PRODUCED_BY, config.ASSOCIATED_WITH, config.PRODUCED_BY, *config.TOOL_RELATIONS)


def _links(db: Tables, relations: Iterable[str]) -> DataFrame:
    """Typed links of ``db`` using one size-checked relation lookup per snapshot."""
    rel = list(relations)
    lookup = db.memo("relation_types", lambda: relation_types(db.cvterm, EXTRACT_RELATIONS))
    if not set(rel) <= set(EXTRACT_RELATIONS):
        lookup = relation_types(db.cvterm, rel)
    return db.feature_relationship.join(lookup.filter(F.col("relation").isin(rel)), "type_id").select(
        "feature_relationship_id", "subject_id", "object_id", "relation"
    )


def combination_memberships(db: Tables) -> DataFrame:
    """Distinct live combination -> live allele pairs over ``partially_produced_by``."""
    links = _links(db, [config.PARTIALLY_PRODUCED_BY])
    combos = live_features(db.feature, config.COMBINATION).select(
        F.col("feature_id").alias("subject_id"), F.col("uniquename").alias("combo_uniquename")
    )
    alleles = live_features(db.feature, config.ALLELE).select(
        F.col("feature_id").alias("object_id"), F.col("uniquename").alias("allele_uniquename")
    )
    return (
        links.select("subject_id", "object_id")
        .distinct()
        .join(combos, "subject_id")
        .join(alleles, "object_id")
        .select(
            F.col("subject_id").alias("combo_feature_id"),
            "combo_uniquename",
            F.col("object_id").alias("allele_feature_id"),
            "allele_uniquename",
        )
    )


def synonym_texts(db: Tables) -> DataFrame:
    """``feature_id, synonym`` for every feature-synonym link (any pub or flag)."""
    return db.feature_synonym.select("feature_id", "synonym_id").join(
        db.synonym_entry.select("synonym_id", F.col("name").alias("synonym")), "synonym_id"
    ).select("feature_id", "synonym")


def entity_synonyms(db: Tables) -> DataFrame:
    """Every feature with its sorted distinct synonym texts (empty if none)."""
    per_feature = synonym_texts(db).groupBy("feature_id").agg(sorted_set("synonym").alias("synonyms"))
    return db.feature.select("feature_id").join(per_feature, "feature_id", "left").select(
        "feature_id",
        F.coalesce("synonyms", F.array().cast("array<string>")).alias("synonyms"),
    )


def tool_vocabulary_terms(db: Tables, vocabulary: str = config.TOOL_VOCABULARY_DB) -> DataFrame:
    """Distinct ``feature_id, term`` of tool-use vocabulary tags.

    The cvterm -> dbxref -> xref_db snowflake is vocabulary sized, so it is
    reduced to ``cvterm_id -> term`` and broadcast after a size check.
    """
    return db.memo(f"tool_vocabulary_terms:{vocabulary}", lambda: _tool_vocabulary_terms(db, vocabulary))


def _tool_vocabulary_terms(db: Tables, vocabulary: str) -> DataFrame:
    db_ids = db.xref_db.filter(F.col("name") == vocabulary).select("db_id")
    terms = (
        db.dbxref.join(F.broadcast(db_ids), "db_id")
        .select("dbxref_id", F.concat(F.lit(config.TERM_ID_PREFIX), "accession").alias("term"))
        .join(db.cvterm.select("cvterm_id", "dbxref_id"), "dbxref_id")
        .select("cvterm_id", "term")
    )
    return (
        db.feature_cvterm.select("feature_id", "cvterm_id")
        .join(checked_broadcast(terms, DIMENSION_ROWS), "cvterm_id")
        .select("feature_id", "term")
        .distinct()
    )


def _tools_with_terms(db: Tables) -> DataFrame:
    """``object_id, tool_id, term`` for live tools that carry a vocabulary term."""
    tools = live_features(db.feature, config.TOOL).select(
        F.col("feature_id").alias("object_id"),
        F.concat(F.lit(config.ENTITY_ID_PREFIX), "uniquename").alias("tool_id"),
    )
    terms = tool_vocabulary_terms(db).withColumnRenamed("feature_id", "object_id")
    return tools.join(terms, "object_id")


def hot_tools(db: Tables, hot_link_rows: int = HOT_LINK_ROWS) -> DataFrame:
    """Tools that are the object of at least ``hot_link_rows`` tool links.

    Counted once per snapshot with partial aggregation; the result is
    bounded (checked) before it is broadcast by the tool joins.
    """
    def build() -> DataFrame:
        links = _links(db, config.TOOL_RELATIONS)
        return hot_keys(links, "object_id", hot_link_rows)

    return db.memo(f"hot_tools:{hot_link_rows}", build)


def _tool_links_to_terms(db: Tables, links: DataFrame, hot_link_rows: int = HOT_LINK_ROWS) -> DataFrame:
    """Join ``links(subject_id, object_id)`` to live tools with terms.

    Deduplicates links first (rank repeats), then joins on the tool with hot
    tools isolated, since one tool can hold a large share of all links.
    """
    tools = _tools_with_terms(db)
    tools_per_key = tools.groupBy("object_id").agg(
        F.collect_list(F.struct("tool_id", "term")).alias("tt")
    )
    joined = split_hot_keys(links.distinct(), tools_per_key, "object_id", hot_tools(db, hot_link_rows))
    return joined.select("subject_id", F.inline("tt")).distinct()


def _from_subjects(links: DataFrame, subjects: DataFrame | None) -> DataFrame:
    """``links`` whose ``subject_id`` is in ``subjects``; all of them without ``subjects``."""
    return links if subjects is None else links.join(subjects.select("subject_id"), "subject_id", "left_semi")


def direct_allele_tools(
    db: Tables, hot_link_rows: int = HOT_LINK_ROWS, subjects: DataFrame | None = None
) -> DataFrame:
    """Distinct ``subject_id, tool_id, term`` over a direct tool relation, for all features or the ``subjects``."""
    links = _from_subjects(_links(db, config.TOOL_RELATIONS).select("subject_id", "object_id"), subjects)
    return _tool_links_to_terms(db, links, hot_link_rows)


def indirect_allele_tools(
    db: Tables, hot_link_rows: int = HOT_LINK_ROWS, subjects: DataFrame | None = None
) -> DataFrame:
    """Distinct ``subject_id, tool_id, term`` over associated_with, producedby, tool link.

    For all features, or only for the ``subjects``.
    The middle nodes may be obsolete or of any kind. Each hop is reduced to
    distinct pairs before the next join.
    """
    assoc = _from_subjects(_links(db, [config.ASSOCIATED_WITH]), subjects).select(
        "subject_id", F.col("object_id").alias("mid1")
    ).distinct()
    produced = _links(db, [config.PRODUCED_BY]).select(
        F.col("subject_id").alias("mid1"), F.col("object_id").alias("mid2")
    ).distinct()
    tool_links = _links(db, config.TOOL_RELATIONS).select(
        F.col("subject_id").alias("mid2"), "object_id"
    ).distinct()
    path = (
        assoc.join(produced, "mid1")
        .select("subject_id", "mid2")
        .distinct()
        .join(tool_links, "mid2")
        .select("subject_id", "object_id")
    )
    return _tool_links_to_terms(db, path, hot_link_rows)


def synonyms_of(db: Tables, features: DataFrame) -> DataFrame:
    """``uniquename, synonym`` of ``features`` (feature_id, uniquename).

    The links of other features are dropped before the texts are looked up.
    """
    links = db.feature_synonym.select("feature_id", "synonym_id").join(features.select("feature_id", "uniquename"), "feature_id")
    texts = db.synonym_entry.select("synonym_id", F.col("name").alias("synonym"))
    return links.select("uniquename", "synonym_id").join(texts, "synonym_id").select("uniquename", "synonym")


def entity_labels(db: Tables, features: DataFrame) -> DataFrame:
    """Per uniquename of ``features``: sorted distinct names and synonyms.

    ``features`` has ``feature_id``, ``uniquename`` and ``name``; one output row per
    uniquename, with ``names`` and ``synonyms`` arrays (empty when none). It is
    read twice, so pass stored rows if it takes joins to find them.
    """
    none = F.lit(None).cast("string")
    names = features.select("uniquename", "name", none.alias("synonym"))
    synonyms = synonyms_of(db, features).select("uniquename", none.alias("name"), "synonym")
    return names.unionByName(synonyms).groupBy("uniquename").agg(
        sorted_set("name").alias("names"), sorted_set("synonym").alias("synonyms"))


def _tools_per_uniquename(tools: DataFrame, features: DataFrame) -> DataFrame:
    """Group tool rows by the uniquename of their subject feature."""
    return (
        tools.join(features.select(F.col("feature_id").alias("subject_id"), "uniquename"), "subject_id")
        .groupBy("uniquename")
        .agg(sorted_set("tool_id").alias("tool_ids"), sorted_set("term").alias("terms"))
    )


def extract_combinations(db: Tables, hot_link_rows: int = HOT_LINK_ROWS) -> DataFrame:
    """One row per live combination and live member allele (see module doc).

    Columns: combo_id, combo_name[], combo_synonyms[], allele_id,
    allele_name[], allele_synonyms[], direct_tool_id[], direct_tool_fbcv[],
    indirect_tool_id[], indirect_tool_fbcv[]. Arrays are sorted, distinct
    and empty when there is nothing.
    """
    pairs = cut(combination_memberships(db).select("combo_uniquename", "allele_uniquename").distinct())
    members = pairs.select(F.col("allele_uniquename").alias("uniquename")).distinct()
    entities = pairs.select(F.col("combo_uniquename").alias("uniquename")).unionByName(members).distinct()
    # The kind of a feature follows from its uniquename, so this finds combinations and alleles at once.
    features = db.feature.filter(~F.col("is_obsolete")).select("feature_id", "uniquename", "name")
    features = cut(features.join(entities, "uniquename", "left_semi"))
    labels = entity_labels(db, features)
    combo_labels = labels.select(
        F.col("uniquename").alias("combo_uniquename"),
        F.col("names").alias("combo_name"),
        F.col("synonyms").alias("combo_synonyms"),
    )
    allele_labels = labels.select(
        F.col("uniquename").alias("allele_uniquename"),
        F.col("names").alias("allele_name"),
        F.col("synonyms").alias("allele_synonyms"),
    )
    alleles = features.join(members, "uniquename", "left_semi").select("feature_id", "uniquename")
    subjects = alleles.select(F.col("feature_id").alias("subject_id"))
    direct = _tools_per_uniquename(direct_allele_tools(db, hot_link_rows, subjects), alleles).select(
        F.col("uniquename").alias("allele_uniquename"),
        F.col("tool_ids").alias("direct_tool_id"),
        F.col("terms").alias("direct_tool_fbcv"),
    )
    indirect = _tools_per_uniquename(indirect_allele_tools(db, hot_link_rows, subjects), alleles).select(
        F.col("uniquename").alias("allele_uniquename"),
        F.col("tool_ids").alias("indirect_tool_id"),
        F.col("terms").alias("indirect_tool_fbcv"),
    )
    empty = F.array().cast("array<string>")
    out = (
        pairs.join(combo_labels, "combo_uniquename", "left")
        .join(allele_labels, "allele_uniquename", "left")
        .join(direct, "allele_uniquename", "left")
        .join(indirect, "allele_uniquename", "left")
    )
    return out.select(
        F.concat(F.lit(config.ENTITY_ID_PREFIX), "combo_uniquename").alias("combo_id"),
        F.coalesce("combo_name", empty).alias("combo_name"),
        F.coalesce("combo_synonyms", empty).alias("combo_synonyms"),
        F.concat(F.lit(config.ENTITY_ID_PREFIX), "allele_uniquename").alias("allele_id"),
        F.coalesce("allele_name", empty).alias("allele_name"),
        F.coalesce("allele_synonyms", empty).alias("allele_synonyms"),
        F.coalesce("direct_tool_id", empty).alias("direct_tool_id"),
        F.coalesce("direct_tool_fbcv", empty).alias("direct_tool_fbcv"),
        F.coalesce("indirect_tool_id", empty).alias("indirect_tool_id"),
        F.coalesce("indirect_tool_fbcv", empty).alias("indirect_tool_fbcv"),
    )


def extract_expression_alleles(db: Tables) -> DataFrame:
    """Live alleles (anchored prefix) that are the object of ``associated_with``
    from a live feature having an expression record, with names and synonyms.
    """
    expressed = db.feature.filter(~F.col("is_obsolete")).select(
        F.col("feature_id").alias("subject_id")
    ).join(
        db.feature_expression.select(F.col("feature_id").alias("subject_id")), "subject_id", "left_semi"
    )
    links = _links(db, [config.ASSOCIATED_WITH]).select(
        "subject_id", F.col("object_id").alias("feature_id")
    ).join(expressed, "subject_id", "left_semi")
    alleles = live_features(db.feature, config.ALLELE, "starts")
    linked = alleles.join(links.select("feature_id"), "feature_id", "left_semi")
    # Names and synonyms cover every live allele row with the same uniquename.
    keyed = alleles.join(linked.select("uniquename").distinct(), "uniquename", "left_semi")
    labels = entity_labels(db, keyed)
    return labels.select(
        F.concat(F.lit(config.ENTITY_ID_PREFIX), "uniquename").alias("allele_id"),
        F.col("names").alias("allele_name"),
        F.col("synonyms").alias("allele_synonyms"),
    )


def extract_listed_alleles(db: Tables, keys: DataFrame) -> DataFrame:
    """Names and synonyms of the features whose uniquename is a listed key.

    ``keys`` has one column ``key`` (already trimmed and distinct). No kind
    prefix is required and obsolete features are kept, but an obsolete
    feature contributes no synonyms.
    """
    feats = db.feature.join(keys.select(F.col("key").alias("uniquename")), "uniquename", "left_semi")
    names = feats.groupBy("uniquename").agg(sorted_set("name").alias("allele_name"))
    syns = synonyms_of(db, feats.filter(~F.col("is_obsolete"))).groupBy("uniquename").agg(
        sorted_set("synonym").alias("allele_synonyms"))
    return names.join(syns, "uniquename", "left").select(
        F.concat(F.lit(config.ENTITY_ID_PREFIX), "uniquename").alias("allele_id"),
        "allele_name",
        F.coalesce("allele_synonyms", F.array().cast("array<string>")).alias("allele_synonyms"),
    )
