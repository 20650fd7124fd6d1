-- Devices and accounts that are linked through any number of others.
WITH RECURSIVE m AS (SELECT DISTINCT msg_offset, value FROM app_log),
p AS (SELECT msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM m),
d AS (
  SELECT msg_offset, v,
    CASE WHEN json_type(v, '$.common.mid') = 'VARCHAR' THEN json_extract_string(v, '$.common.mid') END AS mid,
    CASE WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.ts') AS BIGINT)
         WHEN json_type(v, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.ts'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) END AS ts
  FROM p WHERE json_type(v) = 'OBJECT'),
u AS (SELECT DISTINCT mid, nullif(json_extract_string(v, '$.common.uid'), '') AS uid FROM d WHERE mid IS NOT NULL AND ts IS NOT NULL),
r AS (
  SELECT mid AS person, mid FROM u
  UNION SELECT r.person, b.mid FROM r JOIN u a ON r.mid = a.mid JOIN u b ON a.uid = b.uid),
g AS (SELECT mid, min(person) AS person_id FROM r GROUP BY mid),
n AS (SELECT person_id, count(DISTINCT g.mid) AS devices, count(DISTINCT uid) AS accounts FROM g JOIN u ON g.mid = u.mid GROUP BY person_id)
SELECT g.mid, g.person_id, n.devices, n.accounts FROM g JOIN n ON g.person_id = n.person_id
