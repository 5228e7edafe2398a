-- uses: listed_cases
WITH calls AS (
    SELECT ltrim(customer_code, '0') AS caller, request_id, min(opened_at) AS called_at
    FROM crm_requests WHERE caller <> '' AND opened_at::DATE <> DATE '1900-01-01'
    GROUP BY caller, request_id
)
SELECT case_id, count(called_at) AS calls, max(called_at) AS last_call_at
FROM listed_cases
LEFT JOIN calls ON caller = customer_key AND opened_at::DATE <> DATE '1900-01-01'
               AND called_at >= opened_at - INTERVAL 720 HOUR AND called_at < opened_at
GROUP BY case_id
