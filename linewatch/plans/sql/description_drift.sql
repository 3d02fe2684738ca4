WITH files AS (
    SELECT device, max(poll_ts) AS poll_ts FROM good_captures
    WHERE kind = 'description_file'
        AND device IN (SELECT device FROM newest_walks WHERE target = '1.3.6.1.2.1.31.1.1.1.18')
    GROUP BY device
),
filed AS (SELECT device, if_index, description AS in_file FROM description_lookup JOIN files USING (device, poll_ts)),
walked AS (
    SELECT device, if_index, trim(arg_max(description, line_no), E' \t\n\f\r' || chr(11)) AS on_router
    FROM description_export JOIN files USING (device) GROUP BY ALL
)
SELECT *, CASE WHEN in_file IS NULL THEN 'missing' WHEN on_router IS NULL THEN 'orphaned' ELSE 'stale' END AS finding
FROM filed FULL JOIN walked USING (device, if_index)
WHERE in_file IS DISTINCT FROM on_router
