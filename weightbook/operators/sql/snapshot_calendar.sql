-- Each index's snapshot days in order.
SELECT indice, anomesdia, row_number() OVER in_order AS nth,
       lag(anomesdia) OVER in_order AS previous_day, lead(anomesdia) OVER in_order AS next_day
FROM (SELECT DISTINCT indice, anomesdia FROM raw_constituents)
WINDOW in_order AS (PARTITION BY indice ORDER BY anomesdia)
