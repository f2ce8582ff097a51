SELECT v.VehicleType, f.SeverityScore, count(*) AS AccidentCount
FROM fact f JOIN dim_vehicle v ON f.VehicleID = v.VehicleID
GROUP BY v.VehicleType, f.SeverityScore
