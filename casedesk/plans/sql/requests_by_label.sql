-- Per customer code and label: how many requests, and their entries.
-- uses: request_entries
SELECT customer_code, label, count(DISTINCT request_id) AS n,
       string_agg(entry, '; ' ORDER BY entry) AS entries
FROM request_entries GROUP BY customer_code, label
