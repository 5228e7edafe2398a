-- Every business day.
SELECT moment::DATE AS business_date
FROM generate_series(DATE '2024-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(moment)
WHERE isodow(moment) <= 5 AND moment::DATE NOT IN (SELECT holiday FROM holidays)
