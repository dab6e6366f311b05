-- uses: extract_combinations, standalone_alleles
-- Entities whose name list has two or more names, names merged per role and id.
WITH named AS (
  SELECT 'combination' AS role, combo_id AS id, combo_name AS names FROM extract_combinations
  WHERE len(combo_name) > 1
  UNION ALL
  SELECT 'member', allele_id, allele_name FROM extract_combinations WHERE len(allele_name) > 1
  UNION ALL
  SELECT 'standalone', allele_id, allele_name FROM standalone_alleles WHERE len(allele_name) > 1
)
SELECT role, id, list_sort(list_distinct(flatten(list(names)))) AS names
FROM named GROUP BY role, id
