SELECT line_id, device_no, features FROM label_features
