-- uses: listed_cases
SELECT case_id, customer_key, process_id,
       lag(case_id) OVER history AS previous_case_id,
       opened_at::DATE - lag(opened_at::DATE) OVER history AS gap_days,
       coalesce(lag(is_open) OVER history OR lag(closed_at) OVER history > opened_at, false)
           AS was_open
FROM listed_cases
WHERE uncancelled AND opened_at::DATE <> DATE '1900-01-01' AND process_id IS NOT NULL
  AND customer_key <> '0'
WINDOW history AS (PARTITION BY customer_key, process_id ORDER BY opened_at, case_id)
QUALIFY gap_days <= 90
