-- Every anchor with the tidy and folded forms of its names.
SELECT *,
       upper(trim(route_group, ' ')) AS group_key,
       upper(trim(analyst, ' ')) AS analyst_key,
       translate(group_key, 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS route_key,
       translate(analyst_key, 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS name_key
FROM anchors
