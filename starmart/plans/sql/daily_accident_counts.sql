SELECT d.Date, count(*) AS Accidents, count(*) FILTER (WHERE f.SeverityScore = 3) AS SevereAccidents,
       CAST(sum(f.VehiclesInvolved) AS BIGINT) AS TotalVehicles
FROM fact f JOIN dim_date d ON f.DateID = d.DateID
GROUP BY d.Date
