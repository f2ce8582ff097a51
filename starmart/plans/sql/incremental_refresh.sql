, location_old AS (
    SELECT Location, src_file, src_row,
           row_number() OVER (PARTITION BY Location ORDER BY src_file, src_row) AS rn
    FROM accidents WHERE landed_at < TIMESTAMP '2025-01-01 00:00:00'
),
dim_location_old AS (
    SELECT row_number() OVER (ORDER BY src_file, src_row) AS LocationID, Location
    FROM location_old WHERE rn = 1
),
location_new AS (
    SELECT Location, src_file, src_row,
           row_number() OVER (PARTITION BY Location ORDER BY src_file, src_row) AS rn
    FROM accidents a
    WHERE landed_at >= TIMESTAMP '2025-01-01 00:00:00'
      AND NOT EXISTS (SELECT 1 FROM dim_location_old d WHERE d.Location IS NOT DISTINCT FROM a.Location)
),
dim_location_merged AS (
    SELECT LocationID, Location FROM dim_location_old
    UNION ALL
    SELECT (SELECT coalesce(max(LocationID), 0) FROM dim_location_old)
               + row_number() OVER (ORDER BY src_file, src_row), Location
    FROM location_new WHERE rn = 1
),
date_old AS (
    SELECT CAST(ts AS DATE) AS d, src_file, src_row,
           row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY src_file, src_row) AS rn
    FROM parsed WHERE landed_at < TIMESTAMP '2025-01-01 00:00:00'
),
dim_date_old AS (
    SELECT row_number() OVER (ORDER BY src_file, src_row) AS DateID, d FROM date_old WHERE rn = 1
),
date_new AS (
    SELECT CAST(ts AS DATE) AS d, src_file, src_row,
           row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY src_file, src_row) AS rn
    FROM parsed p
    WHERE landed_at >= TIMESTAMP '2025-01-01 00:00:00'
      AND NOT EXISTS (SELECT 1 FROM dim_date_old o WHERE o.d IS NOT DISTINCT FROM CAST(p.ts AS DATE))
),
dim_date_merged AS (
    SELECT DateID, d FROM dim_date_old
    UNION ALL
    SELECT (SELECT coalesce(max(DateID), 0) FROM dim_date_old) + row_number() OVER (ORDER BY src_file, src_row), d
    FROM date_new WHERE rn = 1
)
SELECT k.AccidentID, CAST(dd.DateID AS BIGINT) AS DateID, CAST(dl.LocationID AS BIGINT) AS LocationID,
       k.VehicleID, k.RoadConditionID, k.VehiclesInvolved, k.SeverityScore
FROM keyed k
JOIN dim_date_merged dd ON dd.d = k.Date
JOIN dim_location_merged dl ON dl.Location = k.Location
