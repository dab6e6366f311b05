-- uses: standalone_alleles
-- Standalone alleles present once with at most one name; label dropped from synonyms.
WITH ok AS (
  SELECT allele_id FROM standalone_alleles
  GROUP BY allele_id HAVING count(*) = 1 AND max(len(allele_name)) <= 1
)
SELECT s.allele_id, s.allele_name[1] AS allele_name,
  CASE WHEN len(s.allele_name) = 1 AND list_contains(s.allele_synonyms, s.allele_name[1])
       THEN list_filter(s.allele_synonyms, lambda x: x <> s.allele_name[1]) ELSE [] END AS allele_synonyms
FROM standalone_alleles s JOIN ok ON ok.allele_id = s.allele_id
