SELECT device, line_no, idx AS if_index, text AS description, idx || ' = ' || text AS file_line
FROM walked_text JOIN newest_walks USING (device, target, poll_ts)
WHERE target = '1.3.6.1.2.1.31.1.1.1.18' AND value <> '""'
