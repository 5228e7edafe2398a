-- Open and closed cases with their business days up to today or their closing.
-- uses: listed_cases, business_dates
SELECT *,
       (SELECT count(*) FROM business_dates
        WHERE business_date >= opened_on AND business_date < seen_on) AS age
FROM (SELECT *, opened_at::DATE AS opened_on,
             if(is_open, DATE '2026-06-10', closed_at::DATE) AS seen_on
      FROM listed_cases)
WHERE (is_open OR is_closed) AND opened_on <> DATE '1900-01-01'
