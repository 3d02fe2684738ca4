SELECT itemid, clock, value, count(*) AS copies
FROM metric_history h
WHERE clock = (SELECT max(clock) FROM metric_history WHERE itemid = h.itemid)
GROUP BY ALL
