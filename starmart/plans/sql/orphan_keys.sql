SELECT AccidentID, 'DateID' AS KeyColumn, DateID AS KeyValue FROM fact
    WHERE DateID IS NOT NULL AND DateID NOT IN (SELECT DateID FROM dim_date WHERE DateID IS NOT NULL)
UNION ALL SELECT AccidentID, 'LocationID', LocationID FROM fact
    WHERE LocationID IS NOT NULL AND LocationID NOT IN (SELECT LocationID FROM dim_location WHERE LocationID IS NOT NULL)
UNION ALL SELECT AccidentID, 'VehicleID', VehicleID FROM fact
    WHERE VehicleID IS NOT NULL AND VehicleID NOT IN (SELECT VehicleID FROM dim_vehicle)
UNION ALL SELECT AccidentID, 'RoadConditionID', RoadConditionID FROM fact
    WHERE RoadConditionID IS NOT NULL AND RoadConditionID NOT IN (SELECT ConditionID FROM dim_road_condition)
