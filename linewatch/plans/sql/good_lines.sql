SELECT DISTINCT device, poll_ts, kind, target, line_no, line
FROM capture_lines JOIN good_captures USING (device, poll_ts, kind, target)
