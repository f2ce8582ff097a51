SELECT Raw,
       CASE WHEN regexp_full_match(trim(Raw),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN try_cast(trim(Raw) AS TIMESTAMP) END AS Parsed
FROM (SELECT ReportedAt AS Raw FROM accidents UNION SELECT RecordedAt FROM road_conditions) raw
