SELECT m.file_name, m.sheet_name, r.col AS missing_column
FROM sheet_manifest m
JOIN (VALUES ('Accidents', 'AccidentID'), ('Accidents', 'ReportedAt'), ('Accidents', 'Location'),
             ('Accidents', 'Severity'), ('Accidents', 'VehiclesInvolved'),
             ('Vehicles', 'VehicleID'), ('Vehicles', 'VehicleType'),
             ('RoadConditions', 'ConditionID'), ('RoadConditions', 'Location'),
             ('RoadConditions', 'RecordedAt'), ('RoadConditions', 'Surface'),
             ('RoadConditions', 'Visibility')) r(sheet, col) ON r.sheet = m.sheet_name
WHERE NOT list_contains(m.columns, r.col)
