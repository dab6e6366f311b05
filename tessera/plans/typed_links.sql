-- Links typed by one of the tool relations (exact names); rank repeats stay.
SELECT fr.feature_relationship_id, fr.subject_id, fr.object_id, c.name AS relation
FROM feature_relationship fr JOIN cvterm c ON fr.type_id = c.cvterm_id
WHERE c.name IN ('encodes_tool', 'carries_tool', 'tagged_with', 'has_reg_region')
