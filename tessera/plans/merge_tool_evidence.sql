-- uses: extract_combinations
-- Direct then indirect tools and terms, repeats kept.
SELECT combo_id, allele_id,
  list_concat(direct_tool_id, indirect_tool_id) AS tool_id,
  list_concat(direct_tool_fbcv, indirect_tool_fbcv) AS tool_fbcv,
  len(direct_tool_id) + len(indirect_tool_id) = 0 AS no_tool
FROM extract_combinations
