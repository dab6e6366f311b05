-- Distinct live combination -> live allele pairs over partially_produced_by.
SELECT DISTINCT fr.subject_id AS combo_feature_id, s.uniquename AS combo_uniquename,
       fr.object_id AS allele_feature_id, o.uniquename AS allele_uniquename
FROM feature_relationship fr
JOIN cvterm c ON fr.type_id = c.cvterm_id AND c.name = 'partially_produced_by'
JOIN feature s ON s.feature_id = fr.subject_id
JOIN feature o ON o.feature_id = fr.object_id
WHERE NOT s.is_obsolete AND regexp_matches(s.uniquename, 'FBco.', 's')
  AND NOT o.is_obsolete AND regexp_matches(o.uniquename, 'FBal.', 's')
