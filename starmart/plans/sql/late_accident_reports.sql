SELECT DISTINCT src_file, src_row, AccidentID, ts AS ReportedAt, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(ts)) / 86400000000) AS BIGINT) AS DelayDays
FROM parsed
WHERE ts IS NOT NULL AND epoch_us(landed_at) - epoch_us(ts) > 30 * 86400000000
