SELECT r.Surface, count(*) AS Accidents, avg(f.SeverityScore) AS AvgSeverity
FROM fact f JOIN dim_road_condition r ON f.RoadConditionID = r.ConditionID
GROUP BY r.Surface
