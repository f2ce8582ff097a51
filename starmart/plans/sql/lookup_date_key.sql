SELECT m.AccidentID, CAST(m.ReportedAt AS DATE) AS Date, d.DateID
FROM merged m LEFT JOIN dim_date d ON d.Date IS NOT DISTINCT FROM CAST(m.ReportedAt AS DATE)
