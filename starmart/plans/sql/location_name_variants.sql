, variants AS (
    SELECT Location AS Variant, count(*) AS Rows,
           lower(regexp_replace(trim(nfc_normalize(Location)), '\s+', ' ', 'g')) AS Folded
    FROM (SELECT Location FROM accidents UNION ALL SELECT Location FROM road_conditions) u
    WHERE Location IS NOT NULL
    GROUP BY Location
)
SELECT Folded, Variant, Rows FROM variants
WHERE Folded IN (SELECT Folded FROM variants GROUP BY Folded HAVING count(*) >= 2)
