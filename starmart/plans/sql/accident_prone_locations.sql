SELECT l.LocationName, count(*) AS Accidents
FROM fact f JOIN dim_location l ON f.LocationID = l.LocationID
GROUP BY l.LocationName
ORDER BY Accidents DESC, l.LocationName ASC NULLS FIRST
LIMIT 5
