WITH steps AS (
    SELECT itemid, clock AS gap_start, lead(clock) OVER (PARTITION BY itemid ORDER BY clock) AS gap_end,
        coalesce(gap_end, max(clock) OVER ()) - clock AS gap_s
    FROM (SELECT DISTINCT itemid, clock FROM metric_history)
),
usual AS (
    SELECT itemid, list(gap_s ORDER BY gap_s)[(count(*) + 1) // 2] AS usual_step_s
    FROM steps WHERE gap_end IS NOT NULL GROUP BY itemid HAVING count(*) >= 2
)
SELECT * FROM steps JOIN usual USING (itemid) WHERE gap_s > 3 * usual_step_s
