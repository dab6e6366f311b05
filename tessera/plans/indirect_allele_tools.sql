-- uses: tool_vocabulary_terms
-- Live tools reached by associated_with, then producedby, then a tool relation.
WITH rel AS (
  SELECT fr.subject_id, fr.object_id, c.name AS relation
  FROM feature_relationship fr JOIN cvterm c ON fr.type_id = c.cvterm_id
)
SELECT DISTINCT a.subject_id, 'FlyBase:' || t.uniquename AS tool_id, tv.term
FROM rel a
JOIN rel p ON p.subject_id = a.object_id AND p.relation = 'producedby'
JOIN rel k ON k.subject_id = p.object_id
  AND k.relation IN ('encodes_tool', 'carries_tool', 'tagged_with', 'has_reg_region')
JOIN feature t ON t.feature_id = k.object_id
JOIN tool_vocabulary_terms tv ON tv.feature_id = t.feature_id
WHERE a.relation = 'associated_with'
  AND NOT t.is_obsolete AND regexp_matches(t.uniquename, 'FBto.', 's')
