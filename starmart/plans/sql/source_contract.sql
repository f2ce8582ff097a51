SELECT f.file_name, r.missing_sheet
FROM (SELECT DISTINCT file_name FROM sheet_manifest) f,
     (VALUES ('Vehicles'), ('Accidents'), ('RoadConditions')) r(missing_sheet)
WHERE NOT EXISTS (SELECT 1 FROM sheet_manifest m
                  WHERE m.file_name = f.file_name AND m.sheet_name = r.missing_sheet)
