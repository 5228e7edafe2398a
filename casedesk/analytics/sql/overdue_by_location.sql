-- uses: case_deadlines, case_location
WITH folded AS (
    SELECT translate(upper(trim(state_code, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS s,
           translate(upper(trim(city, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS c,
           sla
    FROM case_deadlines JOIN case_location USING (case_id)
), cities AS (
    SELECT if(s IN ('', 'NAO INFORMADO'), 'UF INESPECIFICA', s) AS state_code,
           if(c IN ('', 'NAO INFORMADO'), 'MUNICIPIO INESPECIFICO', c) AS city,
           count(*) AS cases,
           count(*) FILTER (sla = 'VENCIDO') AS overdue
    FROM folded GROUP BY state_code, city
)
SELECT *,
       overdue / nullif(sum(overdue) OVER (PARTITION BY state_code), 0) AS state_share,
       1 + (SELECT count(*) FROM cities o
            WHERE o.state_code = c.state_code AND o.overdue > c.overdue) AS city_rank
FROM cities c
