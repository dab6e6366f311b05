-- Distinct keys of the extra allele list, outer white space removed, blanks dropped.
SELECT DISTINCT key FROM (
  SELECT trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS key FROM extra_key
) WHERE key <> ''
