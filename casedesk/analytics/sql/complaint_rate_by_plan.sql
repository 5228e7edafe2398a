-- uses: listed_cases
WITH records AS (
    SELECT DISTINCT ON (customer_key, month_start)
           ltrim(customer_code, '0') AS customer_key, month::DATE AS month_start, plan_name, left_on
    FROM generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) months(month)
    JOIN beneficiaries ON joined_on <= month AND joined_on <> DATE '1900-01-01'
    WHERE customer_key <> ''
    ORDER BY customer_key, month_start, joined_on DESC, member_name DESC, plan_name DESC,
             kinship DESC, member_type DESC, left_on DESC
)
SELECT month_start, coalesce(plan_name, 'NAO INFORMADO') AS plan_name,
       count(DISTINCT r.customer_key) AS members,
       count(case_id) AS cases,
       count(case_id) FILTER (card_group = 'NIP') AS regulator_cases,
       10000 * cases / members AS case_rate,
       10000 * regulator_cases / members AS regulator_rate
FROM records r
LEFT JOIN (FROM listed_cases WHERE uncancelled) c
       ON c.customer_key = r.customer_key AND date_trunc('month', opened_at) = month_start
LEFT JOIN processes USING (process_id)
WHERE left_on IS NULL OR left_on = DATE '1900-01-01' OR left_on > month_start
GROUP BY 1, 2
