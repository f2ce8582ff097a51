SELECT 'Dim_Location' AS TableName, 'LocationID' AS KeyColumn, CAST(LocationID AS VARCHAR) AS KeyValue,
       count(*) AS Rows FROM dim_location WHERE LocationID IS NOT NULL GROUP BY LocationID HAVING count(*) > 1
UNION ALL SELECT 'Dim_Location', 'LocationName', LocationName, count(*)
    FROM dim_location WHERE LocationName IS NOT NULL GROUP BY LocationName HAVING count(*) > 1
UNION ALL SELECT 'Dim_Vehicle', 'VehicleID', CAST(VehicleID AS VARCHAR), count(*)
    FROM dim_vehicle GROUP BY VehicleID HAVING count(*) > 1
UNION ALL SELECT 'Dim_RoadCondition', 'ConditionID', CAST(ConditionID AS VARCHAR), count(*)
    FROM dim_road_condition GROUP BY ConditionID HAVING count(*) > 1
UNION ALL SELECT 'Dim_Date', 'DateID', CAST(DateID AS VARCHAR), count(*)
    FROM dim_date GROUP BY DateID HAVING count(*) > 1
UNION ALL SELECT 'Fact_Accidents', 'AccidentID', CAST(AccidentID AS VARCHAR), count(*)
    FROM fact GROUP BY AccidentID HAVING count(*) > 1
