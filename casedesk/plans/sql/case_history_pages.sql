-- uses: cases_by_label
WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY customer_key ORDER BY n DESC, label, entry) + 19)
              // 20 AS page
    FROM (SELECT customer_key, n, label, unnest(string_split(entries, '; ')) AS entry
          FROM cases_by_label WHERE label IS NOT NULL)
), lines AS (
    SELECT customer_key, page, n, label, string_agg(entry, '; ' ORDER BY entry) AS listed
    FROM paged GROUP BY ALL
)
SELECT customer_key, page,
       string_agg(label || ' - ' || listed, e'\n' ORDER BY n DESC, label) AS body
FROM lines GROUP BY ALL
