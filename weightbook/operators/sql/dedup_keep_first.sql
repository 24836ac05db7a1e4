-- The first item of each run and code.
SELECT * FROM (${project_constituents})
QUALIFY row_number() OVER (PARTITION BY run_id, codigo ORDER BY page, pos) = 1
