-- The state and city of each case under each process that the case or one of its steps has.
-- uses: listed_cases, described_steps, location_fields
WITH forms AS (
    SELECT process_id,
           translate(upper(process_name), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS folded,
           list_position(
               ['NIP.*NAO ASSISTENCIAL', 'OUVIDORIA.*(CLIENTE|OUTROS)', 'CONSUMIDOR.*\.GOV',
                'NIP.*ASSISTENCIAL', 'ORGAOS.*REPRESENTACAO']
                   .list_transform(lambda pattern: regexp_matches(folded, '(?s)' || pattern)),
               true) AS form
    FROM processes
), pairs AS (
    SELECT case_id, process_id FROM listed_cases
    UNION SELECT case_id, process_id FROM described_steps
)
SELECT case_id, process_id,
       coalesce(
           [nip_contract_state, ombudsman_state, consumer_state, nip_care_state,
            agency_state][form],
           if(form IS NULL, 'UF inespecífica', 'UF INESPECIFICA')) AS state_code,
       coalesce(
           [nip_contract_city, ombudsman_city, consumer_city, nip_care_city, agency_city][form],
           'MUNICIPIO INESPECIFICO') AS city
FROM pairs LEFT JOIN forms USING (process_id) LEFT JOIN location_fields USING (case_id)
