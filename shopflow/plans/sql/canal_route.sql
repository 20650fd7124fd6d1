-- Every element of every batch envelope routed to ODS_<TABLE>.
SELECT batch_id, CAST(i - 1 AS INTEGER) AS pos, 'ODS_' || upper("table") AS topic, data[i] AS value
FROM (SELECT *, generate_subscripts(data, 1) AS i FROM canal_batch WHERE data IS NOT NULL)
