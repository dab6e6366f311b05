-- uses: read_extra_keys
-- Features named in the extra key list: names of every feature with the
-- uniquename, synonyms only of its non-obsolete ones.
SELECT 'FlyBase:' || k.key AS allele_id,
  coalesce(list(DISTINCT f.name ORDER BY f.name) FILTER (WHERE f.name IS NOT NULL), []) AS allele_name,
  coalesce(list(DISTINCT s.name ORDER BY s.name) FILTER (WHERE s.name IS NOT NULL AND NOT f.is_obsolete), [])
    AS allele_synonyms
FROM read_extra_keys k
JOIN feature f ON f.uniquename = k.key
LEFT JOIN feature_synonym fs ON fs.feature_id = f.feature_id
LEFT JOIN synonym_entry s ON s.synonym_id = fs.synonym_id
GROUP BY k.key
