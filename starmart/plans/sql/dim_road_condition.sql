SELECT * FROM dim_road_condition
