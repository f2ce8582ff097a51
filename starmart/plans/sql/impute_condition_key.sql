SELECT AccidentID, RoadConditionID, Imputed FROM keyed
