-- uses: request_entries, requests_by_label
WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY customer_code ORDER BY n DESC, label, entry) + 19)
              // 20 AS page
    FROM request_entries JOIN requests_by_label USING (customer_code, label)
), lines AS (
    SELECT customer_code, page, n, label, string_agg(entry, '; ' ORDER BY entry) AS listed
    FROM paged GROUP BY ALL
)
SELECT customer_code, page,
       string_agg(label || ' - ' || listed, e'\n\n' ORDER BY n DESC, label) AS body
FROM lines GROUP BY ALL
