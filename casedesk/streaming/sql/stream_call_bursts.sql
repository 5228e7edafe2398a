WITH calls AS (
    SELECT DISTINCT ltrim(customer_code, '0') AS customer_key, request_id, opened_at
    FROM crm_requests WHERE customer_key <> '' AND opened_at::DATE <> DATE '1900-01-01'
), gaps AS (
    SELECT *, lag(opened_at) OVER (PARTITION BY customer_key ORDER BY opened_at) AS before
    FROM calls
), numbered AS (
    SELECT *,
           count(*) FILTER (opened_at > before + INTERVAL 72 HOUR)
               OVER (PARTITION BY customer_key ORDER BY opened_at) AS burst
    FROM gaps
)
SELECT customer_key, min(opened_at) AS first_call_at, max(opened_at) AS last_call_at,
       count(*) AS calls
FROM numbered GROUP BY customer_key, burst
