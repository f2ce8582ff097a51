SELECT d.Year, d.Month, count(*) AS AccidentCount, avg(f.SeverityScore) AS AvgSeverity
FROM fact f JOIN dim_date d ON f.DateID = d.DateID
GROUP BY d.Year, d.Month
ORDER BY d.Year NULLS FIRST, d.Month NULLS FIRST
