WITH named AS (
    SELECT *, 'huawei' AS vendor,
        split_part(split_part(split_part(name, ' -', 1), 'Cliente ', -1), ':', 1) AS subscriber
    FROM metric_items WHERE contains(name, 'Cliente')
    UNION ALL
    SELECT *, 'mikrotik', trim(split_part(split_part(name, 'pppoe-', -1), '>', 1), ' ')
    FROM metric_items WHERE contains(name, 'pppoe')
)
SELECT itemid, vendor, host, subscriber,
    CASE
        WHEN ends_with(name, ': Bits received') THEN 'download_bps'
        WHEN ends_with(name, ': Bits sent') THEN 'upload_bps'
        WHEN ends_with(name, '- 3 Horas') THEN 'usage_3h'
        WHEN ends_with(name, '- 24 Horas') AND vendor = 'huawei' THEN 'usage_24h'
        WHEN ends_with(name, '- 7 Dias') THEN 'usage_7d'
        WHEN ends_with(name, '- 15 Dias') THEN 'usage_15d'
        WHEN ends_with(name, '- 30 Dias') THEN 'usage_30d'
    END AS metric
FROM named JOIN hosts USING (hostid)
