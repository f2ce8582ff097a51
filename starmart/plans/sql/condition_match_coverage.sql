SELECT l.Location, count(*) AS Accidents, count(*) FILTER (WHERE n.Matched) AS Matched,
       count(*) FILTER (WHERE n.gap_us <= 3600000000) AS WithinHour,
       CAST(count(*) FILTER (WHERE n.gap_us <= 3600000000) AS DOUBLE) / count(*) AS Coverage
FROM loadable l JOIN nearest n ON n.AccidentID = l.AccidentID
GROUP BY l.Location
