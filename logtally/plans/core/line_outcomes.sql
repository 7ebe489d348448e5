SELECT line_id, outcome FROM classified_lines
