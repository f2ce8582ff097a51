SELECT Severity,
       CAST(CASE Severity WHEN 'Minor' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Severe' THEN 3 ELSE 1 END AS INTEGER)
           AS SeverityScore
FROM (SELECT DISTINCT Severity FROM accidents) s
