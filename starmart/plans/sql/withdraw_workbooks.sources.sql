required(sheet_name, names) AS (
    VALUES ('Accidents', ['AccidentID', 'ReportedAt', 'Location', 'Severity', 'VehiclesInvolved']),
           ('Vehicles', ['VehicleID', 'VehicleType']),
           ('RoadConditions', ['ConditionID', 'Location', 'RecordedAt', 'Surface', 'Visibility'])
),
withdrawn AS (
    SELECT file_name FROM sheet_manifest JOIN required USING (sheet_name) WHERE NOT list_has_all(columns, names)
),
accidents AS (SELECT * FROM main.accidents WHERE src_file NOT IN (FROM withdrawn)),
road_conditions AS (SELECT * FROM main.road_conditions WHERE src_file NOT IN (FROM withdrawn)),
vehicles AS (SELECT * FROM main.vehicles WHERE src_file NOT IN (FROM withdrawn))
