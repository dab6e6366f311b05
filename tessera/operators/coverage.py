"""What curated combinations cover, and why others are missing from a release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import config
from tessera.functions.arrays import or_empty, sorted_set
from tessera.operators import extract as X


def tool_use_counts(curated: DataFrame, terms: DataFrame, above: DataFrame, labels: DataFrame) -> DataFrame:
    """Per tool-use term: the curated combinations and alleles that it covers, narrower terms included.

    ``terms`` has the ``term`` rows to report, ``above`` pairs each ``term`` with a broader
    ``ancestor``, and ``labels`` has ``term, label``. Returns ``term, labels, n_combinations,
    n_alleles, n_direct``; terms that nothing uses have zeros. Each id is reduced to one row
    per term before it is counted, so a broad term's rows are spread over tasks.
    """
    id_of = F.explode(F.array(
        F.struct(F.lit("combination").alias("kind"), F.col("combo_id").alias("id")),
        F.struct(F.lit("allele").alias("kind"), F.col("allele_id").alias("id"))))
    used = curated.select("combo_id", "allele_id", F.explode(F.array_distinct("tool_fbcv")).alias("term"))
    used = used.select("term", id_of.alias("of")).select("term", "of.*").distinct()
    itself = terms.select("term", F.col("term").alias("ancestor"))
    reach = above.select("term", "ancestor").unionByName(itself).distinct()
    covered = used.join(reach, "term").groupBy("ancestor", "kind", "id").agg(
        F.max((F.col("term") == F.col("ancestor")).cast("int")).alias("direct"))
    combination = F.col("kind") == "combination"
    counts = covered.groupBy(F.col("ancestor").alias("term")).agg(
        F.count_if(combination).alias("n_combinations"), F.count_if(~combination).alias("n_alleles"),
        F.count_if(combination & (F.col("direct") == 1)).alias("n_direct"))
    named = labels.groupBy("term").agg(sorted_set("label").alias("labels"))
    out = terms.select("term").distinct().join(named, "term", "left").join(counts, "term", "left")
    return out.select("term", or_empty("labels").alias("labels"), *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_combinations", "n_alleles", "n_direct")])


def lookalike_relations(cvterm: DataFrame) -> DataFrame:
    """``type_id, name`` of vocabulary names that are a relation of the extract but for case and blanks."""
    plain = F.regexp_replace(F.regexp_replace(F.lower("name"), r"^\s+|\s+$", ""), r"\s", "_")
    known = list(X.EXTRACT_RELATIONS)
    return cvterm.filter(plain.isin(known) & ~F.col("name").isin(known)).select(F.col("cvterm_id").alias("type_id"), "name")


def unreleased_combinations(
    feature: DataFrame, links: DataFrame, cvterm: DataFrame, extract: DataFrame, curated: DataFrame, violations: DataFrame
) -> DataFrame:
    """Every live combination without a curated row: ``combo_id, names, reasons, lookalikes``.

    ``reasons`` are the rules that its rows of the ``extract`` break, its alleles' included, or
    ``no_member`` if it has no row there. ``lookalikes`` are relation names on links from the
    combination or its alleles that only look like one the extract uses, which is often why
    a member or a tool was not found.
    """
    entity = F.concat(F.lit(config.ENTITY_ID_PREFIX), "uniquename")
    live = X.live_features(feature, config.COMBINATION).select(entity.alias("combo_id"), "feature_id", "name")
    missing = live.join(curated.select("combo_id"), "combo_id", "left_anti")
    names = missing.groupBy("combo_id").agg(sorted_set("name").alias("names"))
    members = extract.select("combo_id", "allele_id").distinct().join(names, "combo_id", "left_semi")

    broken = violations.select(F.col("subject").alias("id"), "rule")
    subjects = members.select("combo_id", F.col("allele_id").alias("id")).unionByName(
        names.select("combo_id", F.col("combo_id").alias("id")))
    reasons = subjects.join(broken, "id").groupBy("combo_id").agg(sorted_set("rule").alias("rules"))

    alleles = X.live_features(feature, config.ALLELE).select(entity.alias("allele_id"), "feature_id")
    sources = missing.select("combo_id", "feature_id").unionByName(
        members.join(alleles, "allele_id").select("combo_id", "feature_id"))
    odd = links.join(lookalike_relations(cvterm), "type_id").select(F.col("subject_id").alias("feature_id"), F.col("name").alias("relation"))
    lookalikes = sources.join(odd.distinct(), "feature_id").groupBy("combo_id").agg(sorted_set("relation").alias("lookalikes"))

    out = names.join(reasons, "combo_id", "left").join(lookalikes, "combo_id", "left")
    return out.select(
        "combo_id", "names", F.coalesce("rules", F.array(F.lit("no_member"))).alias("reasons"),
        or_empty("lookalikes").alias("lookalikes"))
