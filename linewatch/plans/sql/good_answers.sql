-- The varbinds of good captures that lie below their target; `rest` is the part of the OID after it.
SELECT DISTINCT v.*, substr(oid, length(target) + 2) AS rest
FROM varbinds v JOIN good_captures USING (device, poll_ts, target)
WHERE kind = 'snmp_values' AND starts_with(oid, target || '.')
