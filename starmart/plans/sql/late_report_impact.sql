, marked AS (
    SELECT *, CASE WHEN epoch_us(landed_at) - epoch_us(ts) > 30 * 86400000000 THEN date_trunc('month', landed_at) END AS late
    FROM parsed
),
months AS (SELECT late AS m, count(DISTINCT (src_file, src_row)) AS LateRows FROM marked WHERE late IS NOT NULL GROUP BY late),
without AS (
    SELECT m, AccidentID,
           arg_min(ts, {'f': src_file, 'r': src_row}) FILTER (WHERE ts IS NOT NULL) AS ReportedAt,
           arg_min(Location, {'f': src_file, 'r': src_row}) FILTER (WHERE Location IS NOT NULL) AS Location,
           arg_min(Severity, {'f': src_file, 'r': src_row}) FILTER (WHERE Severity IS NOT NULL) AS Severity,
           arg_min(VehiclesInvolved, {'f': src_file, 'r': src_row}) FILTER (WHERE VehiclesInvolved IS NOT NULL) AS VehiclesInvolved
    FROM months, marked WHERE AccidentID IS NOT NULL AND late IS DISTINCT FROM m GROUP BY m, AccidentID
),
places AS (SELECT DISTINCT Location, ReportedAt FROM (SELECT Location, ReportedAt FROM without UNION ALL SELECT Location, ReportedAt FROM loadable)),
closest AS (
    SELECT p.Location, p.ReportedAt,
           arg_min({'id': ConditionID}, {'g': abs(epoch_us(rts) - epoch_us(ReportedAt)), 'f': src_file, 'r': src_row}) AS c
    FROM places p JOIN readings r ON r.Location = p.Location AND rts IS NOT NULL GROUP BY ALL
),
built AS (
    SELECT v.m, v.AccidentID, v.ReportedAt::DATE AS Date, v.Location,
           CASE WHEN c IS NULL THEN 1 + ('0x' || substr(md5('42:condition:' || AccidentID), 1, 15))::BIGINT % 100
                ELSE c.id END AS Condition, VehiclesInvolved,
           CASE Severity WHEN 'Moderate' THEN 2 WHEN 'Severe' THEN 3 ELSE 1 END AS Score
    FROM (FROM without UNION ALL BY NAME SELECT NULL AS m, * FROM loadable) v LEFT JOIN closest USING (Location, ReportedAt)
    WHERE v.Location IS NOT NULL AND v.ReportedAt IS NOT NULL
),
full_facts AS (SELECT months.m, b.* EXCLUDE (m) FROM months, built b WHERE b.m IS NULL),
part_facts AS (FROM built WHERE m IS NOT NULL),
facts AS (
    SELECT m, count(DISTINCT AccidentID) AS n
    FROM ((FROM full_facts EXCEPT FROM part_facts) UNION ALL (FROM part_facts EXCEPT FROM full_facts)) GROUP BY m
),
full_counts AS (SELECT m, Location, date_trunc('month', Date) AS d, count(*) AS n, count(*) FILTER (WHERE Score = 3) AS s FROM full_facts GROUP BY ALL),
part_counts AS (SELECT m, Location, date_trunc('month', Date) AS d, count(*) AS n, count(*) FILTER (WHERE Score = 3) AS s FROM part_facts GROUP BY ALL),
rows AS (
    SELECT m, count(DISTINCT (Location, d)) AS n
    FROM ((FROM full_counts EXCEPT FROM part_counts) UNION ALL (FROM part_counts EXCEPT FROM full_counts)) GROUP BY m
)
SELECT CAST(year(m) AS INTEGER) AS LandedYear, CAST(month(m) AS INTEGER) AS LandedMonth, LateRows,
       coalesce(facts.n, 0) AS FactsChanged, coalesce(rows.n, 0) AS ReportRowsChanged
FROM months LEFT JOIN facts USING (m) LEFT JOIN rows USING (m)
