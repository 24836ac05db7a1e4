-- The stream ends with what a backfill gives.
SELECT * FROM (${weight_delta})
