-- uses: cases_by_label
SELECT customer_key,
       coalesce(string_agg(label || ' - ' || entries, e'\n' ORDER BY n DESC, label), '')
           AS lines_text
FROM cases_by_label GROUP BY customer_key
