-- Overlapping identifier range pairs after making bounds inclusive
-- (a missing bound is 0, exclusive lo +1, exclusive hi -1).
WITH r AS (
  SELECT range_id, owner,
         coalesce(lo, 0) + CASE WHEN lo_inclusive THEN 0 ELSE 1 END AS lo,
         coalesce(hi, 0) - CASE WHEN hi_inclusive THEN 0 ELSE 1 END AS hi
  FROM id_range
)
SELECT a.range_id AS range_a, b.range_id AS range_b, a.owner AS owner_a, b.owner AS owner_b
FROM r a JOIN r b ON a.range_id < b.range_id AND a.lo <= b.hi AND b.lo <= a.hi
