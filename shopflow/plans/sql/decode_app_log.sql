-- Decoded app log messages, one per offset, with a reject reason.
WITH m AS (SELECT DISTINCT msg_offset, value FROM app_log),
p AS (SELECT msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM m),
d AS (
  SELECT msg_offset, v,
    coalesce(json_type(v) = 'OBJECT', false) AS is_obj,
    CASE WHEN json_type(v, '$.common.mid') = 'VARCHAR' THEN json_extract_string(v, '$.common.mid') END AS mid,
    CASE WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.ts') AS BIGINT)
         WHEN json_type(v, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.ts'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) END AS ts
  FROM p),
r AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'not_json' WHEN mid IS NULL THEN 'no_mid' WHEN ts IS NULL THEN 'bad_ts' END AS reject_reason
  FROM d)
SELECT msg_offset,
  CASE WHEN reject_reason IS NULL THEN mid END AS mid,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(v, '$.common.uid') END AS uid,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(v, '$.common.ar') END AS ar,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(v, '$.common.ch') END AS ch,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(v, '$.common.vc') END AS vc,
  CASE WHEN reject_reason IS NULL THEN ts END AS ts,
  CASE WHEN reject_reason IS NULL THEN coalesce(json_type(v, '$.start') <> 'NULL', false) END AS has_start,
  reject_reason
FROM r
