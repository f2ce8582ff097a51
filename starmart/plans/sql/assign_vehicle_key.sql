SELECT AccidentID, 1 + ('0x' || substr(md5('42:vehicle:' || AccidentID), 1, 15))::BIGINT % 200 AS VehicleID
FROM (SELECT DISTINCT AccidentID FROM accidents WHERE AccidentID IS NOT NULL) a
