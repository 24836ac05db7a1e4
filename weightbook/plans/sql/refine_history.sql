-- Publishing changes nothing about the refined rows.
SELECT * FROM (${weight_delta})
