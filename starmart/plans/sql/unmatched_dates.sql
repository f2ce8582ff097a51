SELECT DISTINCT CAST(m.ReportedAt AS DATE) AS Date
FROM merged m
WHERE NOT EXISTS (SELECT 1 FROM dim_date d
                  WHERE (d.Year IS NULL OR d.Year <> 2024)
                    AND d.Date IS NOT DISTINCT FROM CAST(m.ReportedAt AS DATE))
