SELECT AccidentID, Date, Location, RoadConditionID FROM keyed WHERE Imputed
