SELECT 'accidents' AS TableName, 'ReportedAt' AS ColumnName, ReportedAt AS Raw, count(*) AS Rows
FROM parsed WHERE ReportedAt IS NOT NULL AND ts IS NULL GROUP BY ReportedAt
UNION ALL
SELECT 'road_conditions', 'RecordedAt', RecordedAt, count(*)
FROM readings WHERE RecordedAt IS NOT NULL AND rts IS NULL GROUP BY RecordedAt
