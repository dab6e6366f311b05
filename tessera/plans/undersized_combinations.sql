-- uses: extract_combinations
-- Combinations with exactly one member row in the extract.
SELECT combo_id, min(allele_id) AS allele_id
FROM extract_combinations GROUP BY combo_id HAVING count(*) = 1
