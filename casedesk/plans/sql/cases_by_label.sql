-- Per current customer and process label: how many cases, and their entries.
-- uses: customer_case_links
SELECT customer_key, process_label AS label, count(*) AS n,
       string_agg(entry, '; ' ORDER BY entry) AS entries
FROM (SELECT *, if(is_open, '*', '') || case_id AS entry FROM customer_case_links)
GROUP BY customer_key, process_label
