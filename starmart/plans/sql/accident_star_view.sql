SELECT f.AccidentID, d.Date, d.Year, d.Month, l.LocationName, v.VehicleType, r.Surface, r.Visibility,
       f.VehiclesInvolved, f.SeverityScore
FROM fact f
LEFT JOIN dim_date d ON f.DateID = d.DateID
LEFT JOIN dim_location l ON f.LocationID = l.LocationID
LEFT JOIN dim_vehicle v ON f.VehicleID = v.VehicleID
LEFT JOIN dim_road_condition r ON f.RoadConditionID = r.ConditionID
