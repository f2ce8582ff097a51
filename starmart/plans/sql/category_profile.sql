SELECT 'accidents' AS TableName, 'Severity' AS ColumnName, Severity AS Value, count(*) AS Rows
    FROM accidents GROUP BY Severity
UNION ALL SELECT 'road_conditions', 'Surface', Surface, count(*) FROM road_conditions GROUP BY Surface
UNION ALL SELECT 'road_conditions', 'Visibility', Visibility, count(*) FROM road_conditions GROUP BY Visibility
UNION ALL SELECT 'vehicles', 'VehicleType', VehicleType, count(*) FROM vehicles GROUP BY VehicleType
