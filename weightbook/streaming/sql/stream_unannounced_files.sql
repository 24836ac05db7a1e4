SELECT f.file_path, f.modified_at, f.size_bytes
FROM (${partition_data_files}) f
ANTI JOIN (SELECT * FROM (${announced_objects}) WHERE pos = 0) m
  ON m.file_path = f.file_path AND m.sent_at BETWEEN f.modified_at AND f.modified_at + INTERVAL 10 MINUTE
