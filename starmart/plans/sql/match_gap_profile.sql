, gaps AS (
    SELECT CASE WHEN gap_us <= 3600000000 THEN '<=1h'
                WHEN gap_us <= 86400000000 THEN '<=1d'
                WHEN gap_us <= 604800000000 THEN '<=7d'
                WHEN gap_us <= 2592000000000 THEN '<=30d'
                ELSE '>30d' END AS Bucket
    FROM nearest WHERE Matched
)
SELECT b.Bucket, count(g.Bucket) AS Accidents
FROM (VALUES ('<=1h'), ('<=1d'), ('<=7d'), ('<=30d'), ('>30d')) b(Bucket)
LEFT JOIN gaps g ON g.Bucket = b.Bucket
GROUP BY b.Bucket
