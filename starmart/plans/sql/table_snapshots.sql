, snap AS (
    (SELECT 'Dim_Location' AS TableName, LocationID, LocationName FROM dim_location
     ORDER BY LocationID NULLS FIRST, LocationName NULLS FIRST LIMIT 10)
),
snap_v AS (
    SELECT 'Dim_Vehicle' AS TableName, VehicleID, VehicleType FROM dim_vehicle
    ORDER BY VehicleID NULLS FIRST, VehicleType NULLS FIRST LIMIT 10
),
snap_r AS (
    SELECT 'Dim_RoadCondition' AS TableName, ConditionID, Surface, Visibility FROM dim_road_condition
    ORDER BY ConditionID NULLS FIRST, Surface NULLS FIRST, Visibility NULLS FIRST LIMIT 10
),
snap_d AS (
    SELECT 'Dim_Date' AS TableName, DateID, Date, Month, Year, Time FROM dim_date
    ORDER BY DateID NULLS FIRST LIMIT 10
),
snap_f AS (
    SELECT 'Fact_Accidents' AS TableName, * FROM fact ORDER BY AccidentID NULLS FIRST LIMIT 10
)
SELECT TableName, LocationID, LocationName, NULL::BIGINT AS VehicleID, NULL::VARCHAR AS VehicleType,
       NULL::BIGINT AS ConditionID, NULL::VARCHAR AS Surface, NULL::VARCHAR AS Visibility,
       NULL::BIGINT AS DateID, NULL::DATE AS Date, NULL::INTEGER AS Month, NULL::INTEGER AS Year,
       NULL::TIMESTAMP AS Time, NULL::BIGINT AS AccidentID, NULL::BIGINT AS RoadConditionID,
       NULL::BIGINT AS VehiclesInvolved, NULL::INTEGER AS SeverityScore FROM snap
UNION ALL BY NAME SELECT * FROM snap_v
UNION ALL BY NAME SELECT * FROM snap_r
UNION ALL BY NAME SELECT * FROM snap_d
UNION ALL BY NAME SELECT * FROM snap_f
