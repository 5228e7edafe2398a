-- uses: cases_by_label
SELECT customer_key,
       coalesce(string_agg(label || ' x ' || n, ', ' ORDER BY n DESC, label), '') AS counts_text
FROM cases_by_label GROUP BY customer_key
