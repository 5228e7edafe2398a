-- uses: requests_by_label
SELECT customer_code, string_agg(label || ' x ' || n, ', ' ORDER BY n DESC, label) AS counts_text
FROM requests_by_label GROUP BY customer_code
