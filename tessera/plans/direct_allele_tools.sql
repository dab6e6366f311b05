-- uses: tool_vocabulary_terms
-- Live tools linked from a feature by a tool relation, one row per tool term.
SELECT DISTINCT fr.subject_id, 'FlyBase:' || t.uniquename AS tool_id, tv.term
FROM feature_relationship fr
JOIN cvterm c ON fr.type_id = c.cvterm_id
JOIN feature t ON t.feature_id = fr.object_id
JOIN tool_vocabulary_terms tv ON tv.feature_id = t.feature_id
WHERE c.name IN ('encodes_tool', 'carries_tool', 'tagged_with', 'has_reg_region')
  AND NOT t.is_obsolete AND regexp_matches(t.uniquename, 'FBto.', 's')
