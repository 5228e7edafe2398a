-- One status per load, group and person.
-- uses: keyed_roster
SELECT loaded_on, group_key, name_key,
       CASE WHEN bool_or(tidy_status = 'REDISTRIBUIR') THEN 'REDISTRIBUIR'
            WHEN bool_or(tidy_status = 'ATIVO') THEN 'ATIVO'
            ELSE min(tidy_status) END AS status,
       count(*) FILTER (tidy_status = 'ATIVO') > 0 AS any_active
FROM (SELECT *, upper(trim(status, ' ')) AS tidy_status FROM keyed_roster)
WHERE group_key IS NOT NULL AND name_key IS NOT NULL
GROUP BY loaded_on, group_key, name_key
