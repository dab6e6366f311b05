-- Live alleles (default kind, unanchored prefix test) with prefixed IDs.
SELECT feature_id, 'FlyBase:' || uniquename AS id, name
FROM feature
WHERE NOT is_obsolete AND regexp_matches(uniquename, 'FBal.', 's')
