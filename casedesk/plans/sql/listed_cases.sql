-- Each case once, with its state. A flag is null where a time it depends on is null.
SELECT DISTINCT *,
       cancelled_at::DATE = DATE '1900-01-01' AS uncancelled,
       uncancelled AND closed_at::DATE = DATE '1900-01-01' AS is_open,
       uncancelled AND closed_at::DATE <> DATE '1900-01-01' AS is_closed,
       CASE WHEN ltrim(customer_code, '0') = '' THEN '0' ELSE ltrim(customer_code, '0') END
           AS customer_key
FROM wf_cases
