SELECT anomesdia, count(DISTINCT file_path) AS n_files,
       count(DISTINCT file_path) FILTER (NOT kept) AS n_files_superseded,
       count(*) FILTER (kept) AS n_rows_kept, count(*) FILTER (NOT kept) AS n_rows_dropped
FROM (SELECT *, file_path IN (SELECT file_path FROM (${snapshot_scan})) AS kept FROM raw_constituents)
GROUP BY ALL
