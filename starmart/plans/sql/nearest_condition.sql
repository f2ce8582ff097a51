SELECT AccidentID, ConditionID, RecordedAt, Matched FROM nearest
