-- uses: listed_cases, title_labels
WITH customers AS (
    SELECT DISTINCT customer_key FROM listed_cases WHERE is_open
), pairs AS (
    SELECT customer_key, case_id FROM customers JOIN listed_cases USING (customer_key)
    UNION
    SELECT k.customer_key, case_id
    FROM customers k
    JOIN listed_cases c ON lpad(c.customer_key, 9, '0') = lpad(k.customer_key, 9, '0')
)
SELECT pairs.customer_key, case_id, label AS process_label, coalesce(is_open, false) AS is_open
FROM pairs
JOIN listed_cases USING (case_id)
LEFT JOIN processes USING (process_id)
LEFT JOIN title_labels ON typed = process_name
WHERE uncancelled
