, timed AS (
    SELECT *, ReportedAt - lag(ReportedAt) OVER (PARTITION BY Location ORDER BY ReportedAt) > INTERVAL 1 HOUR AS far
    FROM loadable WHERE ReportedAt <> date_trunc('day', ReportedAt)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE far) OVER (PARTITION BY Location ORDER BY ReportedAt) AS chain FROM timed
)
SELECT Location, min(ReportedAt) AS FirstAt, max(ReportedAt) AS LastAt, count(*) AS Accidents,
       count(*) FILTER (WHERE Severity = 'Severe') AS SevereAccidents, CAST(sum(VehiclesInvolved) AS BIGINT) AS TotalVehicles
FROM numbered GROUP BY Location, chain HAVING count(*) > 1
