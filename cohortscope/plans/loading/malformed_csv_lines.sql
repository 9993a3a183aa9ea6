SELECT line_no, file_name, line FROM $export_lines WHERE kind = 'malformed'
