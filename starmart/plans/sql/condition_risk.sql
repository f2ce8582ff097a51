, read AS (
    SELECT DISTINCT src_file, src_row, Location, rts, Surface, Visibility FROM readings
    WHERE Location IS NOT NULL AND rts IS NOT NULL
),
near AS (
    SELECT l.Location, r.Surface, r.Visibility,
           abs(epoch_us(r.rts) - epoch_us(l.ReportedAt)) AS gap,
           row_number() OVER (PARTITION BY l.AccidentID
                              ORDER BY abs(epoch_us(r.rts) - epoch_us(l.ReportedAt)), r.src_file, r.src_row) AS rn
    FROM loadable l JOIN read r USING (Location)
),
counted AS (SELECT * FROM near WHERE rn = 1 AND gap <= 3600000000),
streets AS (SELECT Location, count(*) AS accidents FROM counted GROUP BY Location),
totals AS (SELECT Location, count(*) AS total FROM read GROUP BY Location),
expected AS (
    SELECT Surface, Visibility, sum(accidents / total) AS Expected
    FROM read JOIN streets USING (Location) JOIN totals USING (Location)
    GROUP BY Surface, Visibility
),
observed AS (SELECT Surface, Visibility, count(*) AS n FROM counted GROUP BY ALL)
SELECT e.Surface, e.Visibility, coalesce(n, 0) AS Accidents, Expected, coalesce(n, 0) / Expected AS RiskRatio
FROM expected e LEFT JOIN observed o
ON e.Surface IS NOT DISTINCT FROM o.Surface AND e.Visibility IS NOT DISTINCT FROM o.Visibility
