-- Combination extract, written join-then-aggregate: every branch is joined
-- to the membership pairs first and the fan-out is collapsed by DISTINCT
-- list aggregates at the end.
WITH rel AS (
  SELECT fr.subject_id, fr.object_id, c.name AS relation
  FROM feature_relationship fr JOIN cvterm c ON fr.type_id = c.cvterm_id
),
live AS (SELECT * FROM feature WHERE NOT is_obsolete),
terms AS (
  SELECT fc.feature_id, 'FBcv:' || dx.accession AS term
  FROM feature_cvterm fc
  JOIN cvterm ct ON fc.cvterm_id = ct.cvterm_id
  JOIN dbxref dx ON ct.dbxref_id = dx.dbxref_id
  JOIN xref_db d ON dx.db_id = d.db_id
  WHERE d.name = 'FBcv'
),
tools AS (
  SELECT t.feature_id, 'FlyBase:' || t.uniquename AS tool_id, terms.term
  FROM live t JOIN terms ON terms.feature_id = t.feature_id
  WHERE regexp_matches(t.uniquename, 'FBto.', 's')
),
tool_rel AS (
  SELECT subject_id, object_id FROM rel
  WHERE relation IN ('encodes_tool', 'carries_tool', 'tagged_with', 'has_reg_region')
),
direct AS (
  SELECT tr.subject_id, tools.tool_id, tools.term
  FROM tool_rel tr JOIN tools ON tools.feature_id = tr.object_id
),
indirect AS (
  SELECT a.subject_id, tools.tool_id, tools.term
  FROM rel a
  JOIN rel p ON p.subject_id = a.object_id AND p.relation = 'producedby'
  JOIN tool_rel t ON t.subject_id = p.object_id
  JOIN tools ON tools.feature_id = t.object_id
  WHERE a.relation = 'associated_with'
),
syn AS (
  SELECT fs.feature_id, s.name AS synonym
  FROM feature_synonym fs JOIN synonym_entry s ON s.synonym_id = fs.synonym_id
),
pairs AS (
  SELECT DISTINCT s.uniquename AS cu, o.uniquename AS au
  FROM rel r
  JOIN live s ON s.feature_id = r.subject_id
  JOIN live o ON o.feature_id = r.object_id
  WHERE r.relation = 'partially_produced_by'
    AND regexp_matches(s.uniquename, 'FBco.', 's')
    AND regexp_matches(o.uniquename, 'FBal.', 's')
)
SELECT
  'FlyBase:' || p.cu AS combo_id,
  coalesce(list(DISTINCT cf.name ORDER BY cf.name) FILTER (WHERE cf.name IS NOT NULL), []) AS combo_name,
  coalesce(list(DISTINCT cs.synonym ORDER BY cs.synonym) FILTER (WHERE cs.synonym IS NOT NULL), []) AS combo_synonyms,
  'FlyBase:' || p.au AS allele_id,
  coalesce(list(DISTINCT af.name ORDER BY af.name) FILTER (WHERE af.name IS NOT NULL), []) AS allele_name,
  coalesce(list(DISTINCT asy.synonym ORDER BY asy.synonym) FILTER (WHERE asy.synonym IS NOT NULL), []) AS allele_synonyms,
  coalesce(list(DISTINCT d.tool_id ORDER BY d.tool_id) FILTER (WHERE d.tool_id IS NOT NULL), []) AS direct_tool_id,
  coalesce(list(DISTINCT d.term ORDER BY d.term) FILTER (WHERE d.term IS NOT NULL), []) AS direct_tool_fbcv,
  coalesce(list(DISTINCT i.tool_id ORDER BY i.tool_id) FILTER (WHERE i.tool_id IS NOT NULL), []) AS indirect_tool_id,
  coalesce(list(DISTINCT i.term ORDER BY i.term) FILTER (WHERE i.term IS NOT NULL), []) AS indirect_tool_fbcv
FROM pairs p
LEFT JOIN live cf ON cf.uniquename = p.cu
LEFT JOIN syn cs ON cs.feature_id = cf.feature_id
LEFT JOIN live af ON af.uniquename = p.au
LEFT JOIN syn asy ON asy.feature_id = af.feature_id
LEFT JOIN direct d ON d.subject_id = af.feature_id
LEFT JOIN indirect i ON i.subject_id = af.feature_id
GROUP BY p.cu, p.au
