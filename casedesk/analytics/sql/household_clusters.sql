-- uses: listed_cases
WITH RECURSIVE codes AS (
    SELECT case_id, is_patient, ltrim(code, '0') AS code_key
    FROM (SELECT case_id, false AS is_patient, customer_code AS code FROM listed_cases
          UNION
          SELECT case_id, true, trim(field_value, ' ')
          FROM case_fields SEMI JOIN listed_cases USING (case_id) WHERE control_id = '900')
    WHERE regexp_full_match(code, '[0-9]+') AND code_key <> ''
), links AS (
    SELECT a.code_key AS near, b.code_key AS far
    FROM codes a JOIN codes b ON a.case_id = b.case_id AND a.is_patient <> b.is_patient
    UNION
    SELECT a.code_key, b.code_key
    FROM codes a JOIN codes b ON left(a.code_key, 9) = left(b.code_key, 9)
), reached(customer_key, other) AS (
    SELECT code_key, code_key FROM codes
    UNION
    SELECT customer_key, far FROM reached JOIN links ON near = other
)
SELECT customer_key, min(other) AS cluster_key, count(*) AS cluster_size
FROM reached GROUP BY customer_key
