SELECT DISTINCT 'vehicles' AS TableName, src_file, src_row,
       list_filter([CASE WHEN VehicleID IS NULL THEN 'VehicleID' END,
                    CASE WHEN VehicleType IS NULL THEN 'VehicleType' END], lambda x: x IS NOT NULL) AS Missing
FROM vehicles WHERE VehicleID IS NULL OR VehicleType IS NULL
UNION ALL
SELECT DISTINCT 'road_conditions', src_file, src_row,
       list_filter([CASE WHEN ConditionID IS NULL THEN 'ConditionID' END,
                    CASE WHEN Surface IS NULL THEN 'Surface' END,
                    CASE WHEN Visibility IS NULL THEN 'Visibility' END], lambda x: x IS NOT NULL)
FROM road_conditions WHERE ConditionID IS NULL OR Surface IS NULL OR Visibility IS NULL
