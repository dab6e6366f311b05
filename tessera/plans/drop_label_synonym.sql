-- uses: extract_combinations
-- Synonyms without the single label they contain; empty in every other case.
SELECT combo_id, allele_id,
  CASE WHEN len(combo_name) = 1 AND list_contains(combo_synonyms, combo_name[1])
       THEN list_filter(combo_synonyms, lambda x: x <> combo_name[1]) ELSE [] END AS combo_synonyms,
  CASE WHEN len(allele_name) = 1 AND list_contains(allele_synonyms, allele_name[1])
       THEN list_filter(allele_synonyms, lambda x: x <> allele_name[1]) ELSE [] END AS allele_synonyms
FROM extract_combinations
