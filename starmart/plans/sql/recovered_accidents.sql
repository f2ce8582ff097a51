, wide AS (
    SELECT AccidentID, Location, src_file, src_row, coalesce(ts,
        CASE WHEN regexp_full_match(trim(ReportedAt), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
             THEN try_strptime(trim(ReportedAt), '%d/%m/%Y %H:%M') END,
        CASE WHEN regexp_full_match(trim(ReportedAt), '[0-9]{5}(\.[0-9]+)?')
             THEN TIMESTAMP '1899-12-30' + to_seconds(CAST(round(trim(ReportedAt)::DECIMAL(25, 12) * 86400, 0) AS BIGINT)) END) AS t
    FROM parsed
)
SELECT w.AccidentID, arg_min(t, {'f': src_file, 'r': src_row}) FILTER (WHERE t IS NOT NULL) AS ReportedAt,
       arg_min(w.Location, {'f': src_file, 'r': src_row}) FILTER (WHERE w.Location IS NOT NULL) AS Location
FROM wide w JOIN rejected USING (AccidentID)
GROUP BY w.AccidentID
HAVING ReportedAt IS NOT NULL AND Location IS NOT NULL
