SELECT AccidentID, count(*) AS Rows,
       list_filter([CASE WHEN count(DISTINCT ts) > 1 THEN 'ReportedAt' END,
                    CASE WHEN count(DISTINCT Location) > 1 THEN 'Location' END,
                    CASE WHEN count(DISTINCT Severity) > 1 THEN 'Severity' END,
                    CASE WHEN count(DISTINCT VehiclesInvolved) > 1 THEN 'VehiclesInvolved' END],
                   lambda x: x IS NOT NULL) AS Columns
FROM parsed WHERE AccidentID IS NOT NULL
GROUP BY AccidentID
HAVING count(DISTINCT ts) > 1 OR count(DISTINCT Location) > 1 OR count(DISTINCT Severity) > 1
    OR count(DISTINCT VehiclesInvolved) > 1
