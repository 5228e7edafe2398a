-- uses: keyed_anchors, status_per_load
WITH dated AS (
    SELECT *, timezone('America/Sao_Paulo', timezone('UTC', assigned_at))::DATE AS assigned_on
    FROM keyed_anchors
), loaded AS (
    SELECT *, (SELECT max(r.loaded_on) FROM roster r WHERE r.loaded_on <= assigned_on) AS loaded_on
    FROM dated
)
SELECT case_id, assigned_on, loaded_on, s.name_key IS NOT NULL AS on_roster, status
FROM loaded LEFT JOIN status_per_load s USING (loaded_on, group_key, name_key)
