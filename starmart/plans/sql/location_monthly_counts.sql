SELECT l.LocationName, d.Year, d.Month, count(*) AS Accidents,
       count(*) FILTER (WHERE f.SeverityScore = 3) AS SevereAccidents
FROM fact f JOIN dim_location l ON f.LocationID = l.LocationID JOIN dim_date d ON f.DateID = d.DateID
GROUP BY l.LocationName, d.Year, d.Month
