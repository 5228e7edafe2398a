-- The work steps of people on the current roster.
-- uses: described_steps, current_roster
SELECT *,
       translate(upper(trim(agent_name, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC')
           AS name_key,
       CASE WHEN is_finished THEN finished_at END AS closed_at
FROM described_steps
WHERE is_work AND agent_name <> 'NAO INFORMADO'
  AND name_key IN (SELECT r.name_key FROM current_roster r)
