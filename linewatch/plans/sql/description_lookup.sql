SELECT device, poll_ts, trim(split_part(line, ' = ', 1), E' \t\n\f\r' || chr(11)) AS if_index,
    arg_max(trim(substr(line, strpos(line, ' = ') + 3), E' \t\n\f\r' || chr(11)), line_no) AS description
FROM good_lines WHERE kind = 'description_file' AND contains(line, ' = ')
GROUP BY ALL
