-- Live FBal-anchored alleles associated with a live feature that has an
-- expression record, with names and synonyms of every live feature of the
-- same uniquename.
WITH live AS (SELECT * FROM feature WHERE NOT is_obsolete),
subjects AS (
  SELECT feature_id FROM live WHERE feature_id IN (SELECT feature_id FROM feature_expression)
),
alleles AS (
  SELECT DISTINCT o.uniquename
  FROM feature_relationship fr
  JOIN cvterm c ON fr.type_id = c.cvterm_id AND c.name = 'associated_with'
  JOIN subjects s ON s.feature_id = fr.subject_id
  JOIN live o ON o.feature_id = fr.object_id
  WHERE starts_with(o.uniquename, 'FBal')
)
SELECT 'FlyBase:' || a.uniquename AS allele_id,
  coalesce(list(DISTINCT f.name ORDER BY f.name) FILTER (WHERE f.name IS NOT NULL), []) AS allele_name,
  coalesce(list(DISTINCT s.name ORDER BY s.name) FILTER (WHERE s.name IS NOT NULL), []) AS allele_synonyms
FROM alleles a
JOIN live f ON f.uniquename = a.uniquename
LEFT JOIN feature_synonym fs ON fs.feature_id = f.feature_id
LEFT JOIN synonym_entry s ON s.synonym_id = fs.synonym_id
GROUP BY a.uniquename
