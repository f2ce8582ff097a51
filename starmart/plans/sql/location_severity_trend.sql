, monthly AS (
    SELECT l.LocationName, d.Year, d.Month, count(*) FILTER (WHERE f.SeverityScore = 3) AS SevereAccidents,
           d.Year * 12 + d.Month AS m
    FROM fact f JOIN dim_location l ON f.LocationID = l.LocationID JOIN dim_date d ON f.DateID = d.DateID
    GROUP BY l.LocationName, d.Year, d.Month
)
SELECT a.LocationName, a.Year, a.Month, a.SevereAccidents,
       coalesce(b.SevereAccidents, 0) AS PreviousSevere,
       a.SevereAccidents - coalesce(b.SevereAccidents, 0) AS Change
FROM monthly a
LEFT JOIN monthly b ON b.LocationName = a.LocationName AND b.m = a.m - 1
