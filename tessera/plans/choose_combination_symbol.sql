-- uses: drop_label_synonym
-- Symbol from cleaned synonyms shaped two capitals, digits, optional capital.
WITH m AS (
  SELECT combo_id, allele_id,
    list_filter(combo_synonyms, lambda x: regexp_full_match(x, '[A-Z]{2}[0-9]+[A-Z]?')) AS hits
  FROM drop_label_synonym
),
s AS (
  SELECT combo_id, allele_id, hits,
    list_distinct(list_transform(hits, lambda x: regexp_extract(x, '^[A-Z]{2}[0-9]+'))) AS stems
  FROM m
)
SELECT combo_id, allele_id,
  CASE WHEN len(hits) = 1 THEN hits[1]
       WHEN len(hits) > 1 AND len(stems) = 1 THEN stems[1] END AS combo_symbol
FROM s
