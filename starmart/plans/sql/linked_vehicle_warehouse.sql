, usable AS (
    SELECT AccidentID, VehicleID, min({'f': src_file, 'r': src_row}) AS place
    FROM accident_vehicles
    WHERE AccidentID IN (SELECT AccidentID FROM fact) AND VehicleID IN (SELECT VehicleID FROM dim_vehicle)
    GROUP BY ALL
)
SELECT f.* REPLACE ((SELECT arg_min(VehicleID, place) FROM usable u WHERE u.AccidentID = f.AccidentID) AS VehicleID),
       (SELECT count(*) FROM usable u WHERE u.AccidentID = f.AccidentID) AS LinkedVehicles
FROM fact f
