, found AS (
    SELECT src_file AS file_name, 'Accidents' AS sheet_name, count(*) AS Found FROM accidents GROUP BY src_file
    UNION ALL SELECT src_file, 'Vehicles', count(*) FROM vehicles GROUP BY src_file
    UNION ALL SELECT src_file, 'RoadConditions', count(*) FROM road_conditions GROUP BY src_file
),
claimed AS (
    SELECT file_name, sheet_name, row_count AS Claimed FROM sheet_manifest
    WHERE sheet_name IN ('Accidents', 'Vehicles', 'RoadConditions')
)
SELECT coalesce(c.file_name, f.file_name) AS file_name, coalesce(c.sheet_name, f.sheet_name) AS sheet_name,
       c.Claimed, CAST(coalesce(f.Found, 0) AS BIGINT) AS Found
FROM claimed c FULL JOIN found f ON c.file_name = f.file_name AND c.sheet_name = f.sheet_name
WHERE c.Claimed IS NULL OR c.Claimed <> coalesce(f.Found, 0)
