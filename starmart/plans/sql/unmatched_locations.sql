SELECT Location FROM accidents EXCEPT SELECT Location FROM road_conditions
