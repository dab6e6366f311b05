-- Distinct (feature, tool-use term) pairs; only the database named exactly FBcv counts.
SELECT DISTINCT fc.feature_id, 'FBcv:' || dx.accession AS term
FROM feature_cvterm fc
JOIN cvterm ct ON fc.cvterm_id = ct.cvterm_id
JOIN dbxref dx ON ct.dbxref_id = dx.dbxref_id
JOIN xref_db d ON dx.db_id = d.db_id
WHERE d.name = 'FBcv'
