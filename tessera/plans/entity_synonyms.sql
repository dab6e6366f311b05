-- Every feature with its sorted distinct synonym texts (empty when none).
SELECT f.feature_id,
       coalesce(list(DISTINCT s.name ORDER BY s.name) FILTER (WHERE s.name IS NOT NULL), []) AS synonyms
FROM feature f
LEFT JOIN feature_synonym fs ON fs.feature_id = f.feature_id
LEFT JOIN synonym_entry s ON s.synonym_id = fs.synonym_id
GROUP BY f.feature_id
