-- uses: extract_combinations, drop_label_synonym
-- Single combination labels and their cleaned synonyms with INTERSECTION as the sign.
SELECT e.combo_id, e.allele_id,
  replace(e.combo_name[1], 'INTERSECTION', '∩') AS combo_name,
  list_transform(d.combo_synonyms, lambda x: replace(x, 'INTERSECTION', '∩')) AS combo_synonyms
FROM extract_combinations e
JOIN drop_label_synonym d ON d.combo_id = e.combo_id AND d.allele_id = e.allele_id
WHERE len(e.combo_name) = 1
