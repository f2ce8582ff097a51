, moments AS (SELECT landed_at AS t FROM accidents UNION SELECT landed_at FROM road_conditions),
known AS (
    SELECT t, AccidentID,
           arg_min(ts, {'f': src_file, 'r': src_row}) FILTER (WHERE ts IS NOT NULL) AS ReportedAt,
           arg_min(Location, {'f': src_file, 'r': src_row}) FILTER (WHERE Location IS NOT NULL) AS Location,
           arg_min(Severity, {'f': src_file, 'r': src_row}) FILTER (WHERE Severity IS NOT NULL) AS Severity,
           arg_min(VehiclesInvolved, {'f': src_file, 'r': src_row}) FILTER (WHERE VehiclesInvolved IS NOT NULL) AS VehiclesInvolved
    FROM parsed JOIN moments ON landed_at <= t WHERE AccidentID IS NOT NULL GROUP BY t, AccidentID
),
asked AS (SELECT DISTINCT t, Location, ReportedAt FROM known WHERE Location IS NOT NULL AND ReportedAt IS NOT NULL),
closest AS (
    SELECT t, a.Location, ReportedAt,
           arg_min({'id': ConditionID}, {'g': abs(epoch_us(rts) - epoch_us(ReportedAt)), 'f': src_file, 'r': src_row}) AS c
    FROM asked a JOIN readings r ON r.Location = a.Location AND rts IS NOT NULL AND landed_at <= t GROUP BY ALL
),
facts AS (
    SELECT t, AccidentID, ReportedAt::DATE AS Date, Location,
           CASE WHEN c IS NULL THEN 1 + ('0x' || substr(md5('42:condition:' || AccidentID), 1, 15))::BIGINT % 100
                ELSE c.id END AS RoadConditionID, VehiclesInvolved,
           CAST(CASE Severity WHEN 'Moderate' THEN 2 WHEN 'Severe' THEN 3 ELSE 1 END AS INTEGER) AS SeverityScore
    FROM known JOIN asked USING (t, Location, ReportedAt) LEFT JOIN closest USING (t, Location, ReportedAt)
),
versions AS (SELECT *, {'d': Date, 'l': Location, 'c': RoadConditionID, 'v': VehiclesInvolved, 's': SeverityScore} AS version FROM facts),
changes AS (
    SELECT * FROM versions
    QUALIFY lag(version) OVER (PARTITION BY AccidentID ORDER BY t) IS DISTINCT FROM version
)
SELECT AccidentID, t AS ValidFrom, lead(t) OVER (PARTITION BY AccidentID ORDER BY t) AS ValidTo,
       Date, Location, RoadConditionID, VehiclesInvolved, SeverityScore
FROM changes
