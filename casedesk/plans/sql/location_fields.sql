WITH controls(process_id, control_id, part) AS (
    VALUES ('7718', '255', 'nip_contract_state'), ('7718', '309', 'nip_contract_city'),
           ('6298', '165', 'ombudsman_state'), ('6298', '166', 'ombudsman_city'),
           ('6299', '165', 'ombudsman_state'), ('6299', '166', 'ombudsman_city'),
           ('7501', '145', 'consumer_state'), ('7501', '146', 'consumer_city'),
           ('7717', '27', 'nip_care_state'), ('7717', '28', 'nip_care_city'),
           ('7292', '2', 'agency_state'), ('7292', '3', 'agency_city')
), parts AS (
    SELECT case_id, part, trim(field_value, ' ') AS typed
    FROM case_fields JOIN controls USING (process_id, control_id)
    WHERE case_id IN (SELECT case_id FROM wf_activities WHERE description = 'ABERTURA')
)
SELECT * FROM parts PIVOT (
    max(typed) FOR part IN (
        'nip_contract_state', 'nip_contract_city', 'ombudsman_state', 'ombudsman_city',
        'consumer_state', 'consumer_city', 'nip_care_state', 'nip_care_city',
        'agency_state', 'agency_city'))
