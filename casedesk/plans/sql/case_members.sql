-- uses: listed_cases
WITH records AS (
    SELECT DISTINCT ON (customer_code) * FROM beneficiaries
    ORDER BY customer_code, joined_on DESC, member_name DESC, plan_name DESC, kinship DESC,
             member_type DESC, left_on DESC
), patients AS (
    SELECT case_id, max(trim(field_value, ' ')) AS member_code
    FROM case_fields WHERE control_id = '900' GROUP BY case_id
)
SELECT case_id, member_code,
       coalesce(own.member_name, patient.member_name) AS member_name,
       coalesce(own.plan_name, patient.plan_name) AS plan_name,
       own.plan_name AS own_plan,
       if(patient.kinship = 'NAO INFORMADO', '', patient.kinship) AS kinship,
       patient.member_type, patient.joined_on,
       nullif(patient.left_on, DATE '1900-01-01') AS left_on,
       member_code || ' - ' || coalesce(own.member_name, patient.member_name) AS member_label,
       c.customer_code || ' - ' || customer_name AS customer_label
FROM listed_cases c
LEFT JOIN patients USING (case_id)
LEFT JOIN records own ON own.customer_code = c.customer_code
LEFT JOIN records patient ON patient.customer_code = member_code
