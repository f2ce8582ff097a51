, typed AS (
    SELECT VehicleID, lower(regexp_replace(trim(nfc_normalize(arg_min(VehicleType, {'f': src_file, 'r': src_row}))), '\s+', ' ', 'g')) AS kind
    FROM vehicles WHERE VehicleID IS NOT NULL AND VehicleType IS NOT NULL GROUP BY VehicleID
),
involved AS (
    SELECT DISTINCT AccidentID, VehicleID, kind, SeverityScore
    FROM accident_vehicles JOIN typed USING (VehicleID) JOIN fact f USING (AccidentID)
)
SELECT a.kind AS TypeA, b.kind AS TypeB, count(DISTINCT a.AccidentID) AS Accidents,
       count(DISTINCT a.AccidentID) FILTER (WHERE a.SeverityScore = 3) AS SevereAccidents
FROM involved a JOIN involved b ON a.AccidentID = b.AccidentID AND a.VehicleID <> b.VehicleID AND a.kind <= b.kind
GROUP BY ALL
