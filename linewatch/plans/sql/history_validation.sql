WITH judged AS (
    SELECT itemid, make_timestamp(clock * 1000000)::DATE AS day,
        CASE
            WHEN name IS NULL THEN 'unknown_item'
            WHEN host IS NULL THEN 'unknown_host'
            WHEN row_number() OVER (PARTITION BY itemid, clock, value) > 1 THEN 'repeat'
            WHEN value < max(value) OVER (PARTITION BY itemid, clock) THEN 'outranked'
            ELSE 'clean'
        END AS verdict
    FROM metric_history LEFT JOIN metric_items USING (itemid) LEFT JOIN hosts USING (hostid)
)
SELECT day, verdict, count(*) AS samples, count(DISTINCT itemid) AS item_count FROM judged GROUP BY ALL
