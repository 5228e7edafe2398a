-- uses: requests_by_label
SELECT customer_code,
       string_agg(label || ' - ' || entries, e'\n\n' ORDER BY n DESC, label) AS lines_text
FROM requests_by_label GROUP BY customer_code
