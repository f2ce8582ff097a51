, first_places AS (
    SELECT Location, CAST(row_number() OVER (ORDER BY min({'f': src_file, 'r': src_row})) AS BIGINT) AS id
    FROM main.accidents GROUP BY Location
),
first_dates AS (
    SELECT d, CAST(row_number() OVER (ORDER BY min({'f': src_file, 'r': src_row})) AS BIGINT) AS id
    FROM (SELECT src_file, src_row, CASE WHEN regexp_full_match(trim(ReportedAt),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                 THEN try_cast(trim(ReportedAt) AS TIMESTAMP) END::DATE AS d FROM main.accidents)
    GROUP BY d
)
SELECT AccidentID, d.id AS DateID, p.id AS LocationID, VehicleID, RoadConditionID, VehiclesInvolved, SeverityScore
FROM keyed JOIN first_places p USING (Location) JOIN first_dates d ON d.d = Date
