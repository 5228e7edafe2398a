-- The distinct entries of each customer code and label; open requests are marked.
-- uses: title_labels
SELECT DISTINCT customer_code, label, request_id,
       CASE WHEN closed_at::DATE = DATE '1900-01-01' AND sla_exit_at::DATE = DATE '1900-01-01'
            THEN '*' ELSE '' END || request_id AS entry
FROM crm_requests JOIN title_labels ON typed = reason
WHERE customer_code IS NOT NULL
