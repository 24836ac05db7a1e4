SELECT * FROM (${weight_delta}) WHERE anomesdia = DATE '2024-03-01'
