-- uses: listed_cases, described_steps, current_roster
WITH focal AS (
    SELECT analyst FROM current_roster
    WHERE analyst_key = 'ZELINA TARVOQUE' AND status = 'Ativo' AND route_group ILIKE '%nip%'
)
SELECT case_id,
       (SELECT min(analyst) FROM focal) AS analyst,
       'Coluna adaptada para analista focal de direcionamento.' AS review_note
FROM listed_cases
WHERE EXISTS (FROM focal)
  AND (opening_text ILIKE '%trans%' OR opening_text ILIKE '%redesignação%')
  AND case_id IN (SELECT case_id FROM described_steps WHERE process_name ILIKE '%nip%')
