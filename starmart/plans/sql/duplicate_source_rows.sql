SELECT 'accidents' AS TableName, src_file, count(*) AS Rows, count(DISTINCT src_row) AS Positions
    FROM accidents GROUP BY src_file HAVING count(*) > count(DISTINCT src_row)
UNION ALL SELECT 'vehicles', src_file, count(*), count(DISTINCT src_row)
    FROM vehicles GROUP BY src_file HAVING count(*) > count(DISTINCT src_row)
UNION ALL SELECT 'road_conditions', src_file, count(*), count(DISTINCT src_row)
    FROM road_conditions GROUP BY src_file HAVING count(*) > count(DISTINCT src_row)
