SELECT 'Dim_Location' AS TableName, count(*) AS RowCount FROM dim_location
UNION ALL SELECT 'Dim_Vehicle', count(*) FROM dim_vehicle
UNION ALL SELECT 'Dim_RoadCondition', count(*) FROM dim_road_condition
UNION ALL SELECT 'Dim_Date', count(*) FROM dim_date
UNION ALL SELECT 'Fact_Accidents', count(*) FROM fact
