-- uses: reported_cases
SELECT if(card_group = 'NIP', 'NIP', 'OUVIDORIA_DEMAIS') AS audience,
       upper(trim(analyst, ' ')) AS analyst_key,
       min(nullif(email, '')) AS email
FROM reported_cases LEFT JOIN agents ON upper(trim(agent_name, ' ')) = upper(trim(analyst, ' '))
WHERE card_group IN ('NIP', 'OUVIDORIA', 'DEMAIS PROCESSOS') AND trim(analyst, ' ') <> ''
GROUP BY audience, analyst_key
