"""Curation: integrity rules and clean-ups applied to the extracts.

Row-wise clean-ups (label removal from synonyms, label rewriting, merging
tool evidence, symbol choice) are native array and regex expressions, so
they run inside whole-stage code generation with no Python in the loop.
Rules that need a set (terms under the tool-use root) are joins: the term
list is exploded with positions, semi-joined to the size-checked set, and
regrouped, which keeps order and repeats.

Integrity failures are returned as a ``violations`` table
``(level, rule, subject)``. A failing combination is quarantined whole,
since dropping one member would change what the combination means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import config
from tessera.functions.arrays import empty_strings, sorted_set
from tessera.functions.joins import checked_broadcast

# Symbol pattern: two ASCII capitals, digits, optionally one more capital,
# over the whole text. The stem is the part before the final capital.
SYMBOL_PATTERN = r"^[A-Z]{2}[0-9]+[A-Z]?\z"
SYMBOL_STEM = r"^([A-Z]{2}[0-9]+)"
INTERSECTION_WORD = "INTERSECTION"
INTERSECTION_SIGN = "∩"

# Bound on the term set broadcast by restrict_to_subtree.
TERM_SET_ROWS = 5_000_000


def without_label(names: Column, synonyms: Column) -> Column:
    """Synonyms minus the single label; empty unless exactly one label is among them."""
    label = F.try_element_at(names, F.lit(1))
    keep = (F.size(names) == 1) & F.coalesce(F.array_contains(synonyms, label), F.lit(False))
    return F.when(keep, F.array_remove(synonyms, label)).otherwise(empty_strings())


def drop_label_synonym(extract: DataFrame) -> DataFrame:
    """Per combination row: both synonym lists with their own label removed."""
    return extract.select(
        "combo_id",
        "allele_id",
        without_label(F.col("combo_name"), F.col("combo_synonyms")).alias("combo_synonyms"),
        without_label(F.col("allele_name"), F.col("allele_synonyms")).alias("allele_synonyms"),
    )


def spell_intersection(text: Column) -> Column:
    """Replace every ``INTERSECTION`` with the intersection sign."""
    return F.replace(text, F.lit(INTERSECTION_WORD), F.lit(INTERSECTION_SIGN))


def rewrite_intersection_labels(extract: DataFrame) -> DataFrame:
    """Single-label combination rows with ``INTERSECTION`` spelled as the sign,
    in the label and in the synonyms left after dropping the label."""
    dropped = without_label(F.col("combo_name"), F.col("combo_synonyms"))
    return extract.filter(F.size("combo_name") == 1).select(
        "combo_id",
        "allele_id",
        spell_intersection(F.try_element_at("combo_name", F.lit(1))).alias("combo_name"),
        F.transform(dropped, spell_intersection).alias("combo_synonyms"),
    )


def merge_tool_evidence(extract: DataFrame) -> DataFrame:
    """Direct then indirect tool IDs and terms, repeats kept; flags rows with no tool."""
    tool_id = F.concat("direct_tool_id", "indirect_tool_id")
    return extract.select(
        "combo_id",
        "allele_id",
        tool_id.alias("tool_id"),
        F.concat("direct_tool_fbcv", "indirect_tool_fbcv").alias("tool_fbcv"),
        (F.size(tool_id) == 0).alias("no_tool"),
    )


def keep_listed_terms(df: DataFrame, key: list[str], col: str, allowed: DataFrame) -> DataFrame:
    """Filter the string array ``col`` to values in ``allowed(term)``, keeping
    order and repeats. ``key`` identifies rows of ``df``."""
    allowed_b = checked_broadcast(allowed.select(F.col("term").alias("_t")).distinct(), TERM_SET_ROWS)
    exploded = df.select(*key, F.posexplode(col).alias("_pos", "_t"))
    kept = (
        exploded.join(allowed_b, "_t", "left_semi")
        .groupBy(*key)
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "_t"))).alias("_kept"))
        .select(*key, F.transform("_kept", lambda x: x["_t"]).alias("_kept"))
    )
    return (
        df.join(kept, key, "left")
        .withColumn(col, F.coalesce("_kept", empty_strings()))
        .drop("_kept")
    )


def restrict_to_subtree(merged: DataFrame, subtree_terms: DataFrame) -> DataFrame:
    """Rows with tools: terms restricted to the subtree; tool IDs unchanged."""
    with_tools = merged.filter(~F.col("no_tool")).select("combo_id", "allele_id", "tool_id", "tool_fbcv")
    out = keep_listed_terms(with_tools, ["combo_id", "allele_id"], "tool_fbcv", subtree_terms)
    return out.select(
        "combo_id", "allele_id", "tool_id", "tool_fbcv", (F.size("tool_fbcv") == 0).alias("no_term")
    )


def choose_symbol(synonyms: Column) -> Column:
    """One matching synonym: itself; several sharing one stem: the stem; else NULL."""
    matches = F.filter(synonyms, lambda s: s.rlike(SYMBOL_PATTERN))
    stems = F.array_distinct(F.transform(matches, lambda s: F.regexp_extract(s, SYMBOL_STEM, 1)))
    return (
        F.when(F.size(matches) == 1, F.try_element_at(matches, F.lit(1)))
        .when((F.size(matches) > 1) & (F.size(stems) == 1), F.try_element_at(stems, F.lit(1)))
    )


def choose_combination_symbol(extract: DataFrame) -> DataFrame:
    """Per combination row: the symbol chosen from its label-free synonyms."""
    dropped = without_label(F.col("combo_name"), F.col("combo_synonyms"))
    return extract.select("combo_id", "allele_id", choose_symbol(dropped).alias("combo_symbol"))


def undersized_combinations(extract: DataFrame, minimum: int = 2) -> DataFrame:
    """Combinations with fewer than ``minimum`` member rows, with that member."""
    return (
        extract.groupBy("combo_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("allele_id").alias("allele_id"))
        .filter(F.col("n") < minimum)
        .select("combo_id", "allele_id")
    )


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Stack tables with the same columns; whole-row repeats once."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def exclude_known(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not a ``key`` of ``other``."""
    return df.join(other.select(key).distinct(), key, "left_anti")


def standalone_alleles(expression: DataFrame, listed: DataFrame, extract: DataFrame) -> DataFrame:
    """Expression and listed alleles, whole-row repeats once, minus combination members."""
    return exclude_known(union_distinct(expression, listed), extract, "allele_id")


def multi_label_entities(extract: DataFrame, standalone: DataFrame) -> DataFrame:
    """``role, id, names`` for entities carrying more than one name."""
    combos = extract.filter(F.size("combo_name") > 1).select(
        F.lit("combination").alias("role"), F.col("combo_id").alias("id"), F.col("combo_name").alias("names")
    )
    members = extract.filter(F.size("allele_name") > 1).select(
        F.lit("member").alias("role"), F.col("allele_id").alias("id"), F.col("allele_name").alias("names")
    )
    alone = standalone.filter(F.size("allele_name") > 1).select(
        F.lit("standalone").alias("role"), F.col("allele_id").alias("id"), F.col("allele_name").alias("names")
    )
    return (
        combos.unionByName(members)
        .unionByName(alone)
        .select("role", "id", F.explode("names").alias("name"))
        .groupBy("role", "id")
        .agg(sorted_set("name").alias("names"))
    )


def _violation(df: DataFrame, rule: str, subject: str) -> DataFrame:
    return df.select(
        F.lit("ERROR").alias("level"), F.lit(rule).alias("rule"), F.col(subject).alias("subject")
    )


def combination_violations(extract: DataFrame, subtree_terms: DataFrame) -> DataFrame:
    """Integrity failures of combination rows, one row per rule and entity."""
    merged = merge_tool_evidence(extract)
    restricted = restrict_to_subtree(merged, subtree_terms)
    parts = [
        _violation(undersized_combinations(extract), "single_member", "combo_id"),
        _violation(extract.filter(F.size("combo_name") > 1), "multiple_combo_names", "combo_id"),
        _violation(extract.filter(F.size("allele_name") > 1), "multiple_allele_names", "allele_id"),
        _violation(merged.filter("no_tool"), "no_tool", "combo_id"),
        _violation(restricted.filter("no_term"), "no_subtree_term", "combo_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def allele_violations(standalone: DataFrame) -> DataFrame:
    """Standalone alleles carrying more than one name."""
    return _violation(standalone.filter(F.size("allele_name") > 1), "multiple_allele_names", "allele_id").distinct()


def curate_combinations(extract: DataFrame, subtree_terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Curated combination rows and the violations that quarantined the rest.

    A combination is removed whole when any rule fires on any of its rows:
    one member, several labels, no tool, or no term left under the root.
    """
    violations = combination_violations(extract, subtree_terms)
    failing_rows = (
        violations.filter(F.col("rule") != "multiple_allele_names")
        .select(F.col("subject").alias("combo_id"))
        .unionByName(
            extract.filter(F.size("allele_name") > 1).select("combo_id")
        )
        .distinct()
    )
    kept = extract.join(failing_rows, "combo_id", "left_anti")
    rows = kept.select(
        "combo_id",
        spell_intersection(F.try_element_at("combo_name", F.lit(1))).alias("combo_name"),
        without_label(F.col("combo_name"), F.col("combo_synonyms")).alias("combo_synonyms"),
        "allele_id",
        F.try_element_at("allele_name", F.lit(1)).alias("allele_name"),
        without_label(F.col("allele_name"), F.col("allele_synonyms")).alias("allele_synonyms"),
        F.concat("direct_tool_id", "indirect_tool_id").alias("tool_id"),
        F.concat("direct_tool_fbcv", "indirect_tool_fbcv").alias("tool_fbcv"),
        choose_symbol(without_label(F.col("combo_name"), F.col("combo_synonyms"))).alias("combo_symbol"),
    )
    rows = keep_listed_terms(rows, ["combo_id", "allele_id"], "tool_fbcv", subtree_terms)
    return (
        rows.select(
            "combo_id", "combo_name", "combo_synonyms", "allele_id", "allele_name",
            "allele_synonyms", "tool_id", "tool_fbcv", "combo_symbol",
        ),
        violations,
    )


def curate_alleles(expression: DataFrame, listed: DataFrame, extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Curated standalone alleles and the violations of the ones held back.

    An allele listed twice (the two sources disagree) or with several names
    is quarantined. The rest get their single label (NULL when none) and
    synonyms without that label.
    """
    alone = standalone_alleles(expression, listed, extract)
    single = alone.groupBy("allele_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("allele_name").alias("allele_name"), F.first("allele_synonyms").alias("allele_synonyms")
    ).filter((F.col("n") == 1) & F.coalesce(F.size("allele_name") <= 1, F.lit(True)))
    rows = single.select(
        "allele_id",
        F.try_element_at("allele_name", F.lit(1)).alias("allele_name"),
        without_label(F.col("allele_name"), F.col("allele_synonyms")).alias("allele_synonyms"),
    )
    return rows, allele_violations(alone)


def tool_combination_counts(curated: DataFrame) -> DataFrame:
    """Per tool ID: distinct curated combinations and member alleles using it.

    Written as distinct (tool, kind, id) triples then one grouped count, so
    each step aggregates partially inside the tasks before shuffling and the
    one tool used by a tenth of all rows never lands whole on one task.
    """
    exploded = curated.select(F.explode("tool_id").alias("tool_id"), "combo_id", "allele_id")
    triples = exploded.select(
        "tool_id",
        F.explode(
            F.array(
                F.struct(F.lit("c").alias("k"), F.col("combo_id").alias("v")),
                F.struct(F.lit("a").alias("k"), F.col("allele_id").alias("v")),
            )
        ).alias("kv"),
    ).select("tool_id", F.col("kv.k").alias("k"), F.col("kv.v").alias("v")).distinct()
    return triples.groupBy("tool_id").agg(
        F.count(F.when(F.col("k") == "c", 1)).cast("long").alias("n_combinations"),
        F.count(F.when(F.col("k") == "a", 1)).cast("long").alias("n_alleles"),
    )


def tool_use_terms(subtree_nodes: DataFrame, obo_base_col: str = "obo") -> DataFrame:
    """``term`` as ``FBcv:<accession>`` for subtree node IRIs ending in ``FBcv_<accession>``."""
    acc = F.regexp_extract("node", r"FBcv_([^/#_]+)$", 1)
    return subtree_nodes.filter(acc != "").select(F.concat(F.lit(config.TERM_ID_PREFIX), acc).alias("term")).distinct()
