SELECT v.VehicleType, count(*) AS Accidents, avg(f.SeverityScore) AS AvgSeverity
FROM fact f JOIN dim_vehicle v ON f.VehicleID = v.VehicleID
GROUP BY v.VehicleType
