SELECT device_no, line_id, features FROM current_labels
