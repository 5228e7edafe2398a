-- Each listed case's amounts, before its process is taken into account.
-- uses: listed_cases
WITH texts AS (
    SELECT case_id, control_id, max(trim(field_value, ' ')) AS typed
    FROM case_fields WHERE field_value IS NOT NULL GROUP BY case_id, control_id
), parsed AS (
    SELECT *,
           CASE WHEN typed = '' THEN 0
                WHEN regexp_full_match(replace(typed, '.', ''), '-?[0-9]+(,[0-9]+)?')
                THEN translate(typed, ',.', '.')::DOUBLE END AS amount
    FROM texts
)
SELECT c.case_id,
       if(r.typed IS NULL, 0, r.amount) AS refund,
       if(i.typed IS NULL, 0, i.amount) AS invoice,
       if(d2.typed IS NULL, d1.amount, d2.amount) AS discount,
       if(v.typed IS NULL, 0, v.amount) AS reversal,
       nullif(f.typed, 'NAO INFORMADO') AS refund_ref
FROM listed_cases c
LEFT JOIN parsed r ON r.case_id = c.case_id AND r.control_id = '901'
LEFT JOIN parsed i ON i.case_id = c.case_id AND i.control_id = '902'
LEFT JOIN parsed d1 ON d1.case_id = c.case_id AND d1.control_id = '903'
LEFT JOIN parsed d2 ON d2.case_id = c.case_id AND d2.control_id = '904'
LEFT JOIN parsed v ON v.case_id = c.case_id AND v.control_id = '905'
LEFT JOIN parsed f ON f.case_id = c.case_id AND f.control_id = '906'
