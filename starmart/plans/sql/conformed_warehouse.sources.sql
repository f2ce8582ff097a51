spellings AS (
    SELECT Location AS Spelling, first_value(Location) OVER (PARTITION BY folded ORDER BY n DESC, encode(Location)) AS Place
    FROM (SELECT Location, count(*) AS n, lower(regexp_replace(trim(nfc_normalize(Location)), '\s+', ' ', 'g')) AS folded
          FROM (SELECT DISTINCT 1, src_file, src_row, Location FROM main.accidents
                UNION ALL SELECT DISTINCT 2, src_file, src_row, Location FROM main.road_conditions)
          WHERE Location IS NOT NULL GROUP BY Location)
),
accidents AS (
    SELECT a.* REPLACE (Place AS Location) FROM main.accidents a LEFT JOIN spellings ON Location = Spelling
),
road_conditions AS (
    SELECT r.* REPLACE (Place AS Location) FROM main.road_conditions r LEFT JOIN spellings ON Location = Spelling
)
