-- The stream ends with what the batch job gives.
SELECT * FROM (${extract_snapshots})
