-- uses: extract_combinations, extract_expression_alleles, extract_listed_alleles
-- Expression and listed alleles (whole-row repeats once) outside every combination.
SELECT * FROM (
  SELECT * FROM extract_expression_alleles
  UNION
  SELECT * FROM extract_listed_alleles
) x
WHERE allele_id NOT IN (SELECT allele_id FROM extract_combinations)
