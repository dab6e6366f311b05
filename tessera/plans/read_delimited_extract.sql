-- uses: extract_combinations
-- The extract after a tab-separated round trip: lists are joined by '|' and
-- split again, so a name holding '|' comes back as two; an empty list stays empty.
SELECT combo_id,
  CASE WHEN len(combo_name) = 0 OR array_to_string(combo_name, '|') = '' THEN []
       ELSE string_split(array_to_string(combo_name, '|'), '|') END AS combo_name,
  allele_id,
  CASE WHEN len(allele_name) = 0 OR array_to_string(allele_name, '|') = '' THEN []
       ELSE string_split(array_to_string(allele_name, '|'), '|') END AS allele_name
FROM extract_combinations
