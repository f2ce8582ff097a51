SELECT m.AccidentID, m.Location, l.LocationID
FROM merged m LEFT JOIN dim_location l ON l.LocationName IS NOT DISTINCT FROM m.Location
