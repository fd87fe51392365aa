SELECT * EXCLUDE (line_no) FROM ${parsed_lines}
