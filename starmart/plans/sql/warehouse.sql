WITH
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(ReportedAt),
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(trim(ReportedAt) AS TIMESTAMP) END AS ts
    FROM accidents
),
readings AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(RecordedAt),
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(trim(RecordedAt) AS TIMESTAMP) END AS rts
    FROM road_conditions
),
merged AS (
    SELECT AccidentID,
           arg_min(ts, {'f': src_file, 'r': src_row}) FILTER (WHERE ts IS NOT NULL) AS ReportedAt,
           arg_min(Location, {'f': src_file, 'r': src_row}) FILTER (WHERE Location IS NOT NULL) AS Location,
           arg_min(Severity, {'f': src_file, 'r': src_row}) FILTER (WHERE Severity IS NOT NULL) AS Severity,
           arg_min(VehiclesInvolved, {'f': src_file, 'r': src_row})
               FILTER (WHERE VehiclesInvolved IS NOT NULL) AS VehiclesInvolved
    FROM parsed
    WHERE AccidentID IS NOT NULL
    GROUP BY AccidentID
),
rejected AS (
    SELECT AccidentID,
           CASE WHEN ReportedAt IS NULL AND Location IS NULL THEN 'missing ReportedAt and Location'
                WHEN ReportedAt IS NULL THEN 'missing ReportedAt'
                ELSE 'missing Location' END AS Reason
    FROM merged
    WHERE ReportedAt IS NULL OR Location IS NULL
),
loadable AS (
    SELECT * FROM merged WHERE ReportedAt IS NOT NULL AND Location IS NOT NULL
),
location_first AS (
    SELECT Location, src_file, src_row,
           row_number() OVER (PARTITION BY Location ORDER BY src_file, src_row) AS rn
    FROM accidents
),
dim_location AS (
    SELECT CAST(row_number() OVER (ORDER BY src_file, src_row) AS BIGINT) AS LocationID,
           Location AS LocationName
    FROM location_first WHERE rn = 1
),
date_first AS (
    SELECT CAST(ts AS DATE) AS d, src_file, src_row,
           row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY src_file, src_row) AS rn
    FROM parsed
),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY src_file, src_row) AS BIGINT) AS DateID,
           d AS Date,
           CAST(month(d) AS INTEGER) AS Month,
           CAST(year(d) AS INTEGER) AS Year,
           CAST(d AS TIMESTAMP) AS Time
    FROM date_first WHERE rn = 1
),
dim_vehicle AS (
    SELECT VehicleID, VehicleType FROM vehicles
    WHERE VehicleID IS NOT NULL AND VehicleType IS NOT NULL
),
dim_road_condition AS (
    SELECT ConditionID, Surface, Visibility FROM road_conditions
    WHERE ConditionID IS NOT NULL AND Surface IS NOT NULL AND Visibility IS NOT NULL
),
candidates AS (
    SELECT l.AccidentID, r.ConditionID, r.rts,
           abs(epoch_us(r.rts) - epoch_us(l.ReportedAt)) AS gap_us,
           row_number() OVER (PARTITION BY l.AccidentID
                              ORDER BY abs(epoch_us(r.rts) - epoch_us(l.ReportedAt)),
                                       r.src_file, r.src_row) AS rn
    FROM loadable l
    JOIN readings r ON r.Location = l.Location AND r.rts IS NOT NULL
),
nearest AS (
    SELECT l.AccidentID, c.ConditionID, c.rts AS RecordedAt, c.rn IS NOT NULL AS Matched, c.gap_us
    FROM loadable l
    LEFT JOIN (SELECT * FROM candidates WHERE rn = 1) c ON c.AccidentID = l.AccidentID
),
keyed AS (
    SELECT l.AccidentID,
           d.DateID,
           loc.LocationID,
           1 + ('0x' || substr(md5('42:vehicle:' || l.AccidentID), 1, 15))::BIGINT % 200 AS VehicleID,
           CASE WHEN n.Matched THEN n.ConditionID
                ELSE 1 + ('0x' || substr(md5('42:condition:' || l.AccidentID), 1, 15))::BIGINT % 100
           END AS RoadConditionID,
           l.VehiclesInvolved,
           CAST(CASE l.Severity WHEN 'Minor' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Severe' THEN 3 ELSE 1 END
                AS INTEGER) AS SeverityScore,
           CAST(l.ReportedAt AS DATE) AS Date,
           l.Location,
           NOT n.Matched AS Imputed
    FROM loadable l
    JOIN dim_date d ON d.Date = CAST(l.ReportedAt AS DATE)
    JOIN dim_location loc ON loc.LocationName = l.Location
    JOIN nearest n ON n.AccidentID = l.AccidentID
),
fact AS (
    SELECT AccidentID, DateID, LocationID, VehicleID, RoadConditionID, VehiclesInvolved, SeverityScore
    FROM keyed
)
