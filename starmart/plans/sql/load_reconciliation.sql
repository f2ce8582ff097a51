SELECT 'source_rows' AS Stage, count(*) AS Rows FROM accidents
UNION ALL SELECT 'null_id_rows', count(*) FROM accidents WHERE AccidentID IS NULL
UNION ALL SELECT 'distinct_ids', count(DISTINCT AccidentID) FROM accidents
UNION ALL SELECT 'rejected', count(*) FROM rejected
UNION ALL SELECT 'facts', count(*) FROM fact
UNION ALL SELECT 'imputed', count(*) FROM keyed WHERE Imputed
UNION ALL SELECT 'matched', count(*) FROM keyed WHERE NOT Imputed
