-- uses: worklist, phase_precedence, last_closer, own_history
WITH pieces AS (
    SELECT p.*, c.agent_name AS closer,
           strftime(c.last_close, '%d/%m/%Y %H:%M') AS last_time,
           strftime(o.last_close, '%d/%m/%Y %H:%M') AS own_time,
           strftime(started_at, '%d/%m/%Y') AS start_day,
           'Se organize com colega para definir quem dará continuidade na demanda. Lembrando que a '
               || 'recomendação é de seguir a fidelização de casos, salvo exceções de cobertura.'
               AS advice
    FROM phase_precedence p
    JOIN worklist USING (case_id)
    LEFT JOIN last_closer c USING (case_id)
    LEFT JOIN own_history o USING (case_id)
)
SELECT case_id,
       '🤖 ' || CASE
           WHEN is_redistributed
           THEN 'Atividade finalizada pela última vez pelo analista substituído ' || closer
                || ' em '
                || coalesce(if(is_return, own_time, last_time), 'DATA/HORA NÃO ENCONTRADAS')
           WHEN is_shared AND last_time IS NULL
           THEN 'O analista ' || closer || ' assumiu sua demanda.' || advice
           WHEN is_shared
           THEN 'O analista ' || closer || ' fechou pela última vez em ' || last_time || '. '
                || advice
           WHEN is_return AND own_time IS NULL
           THEN 'Atividade assumida pelo analista em ' || start_day
           WHEN is_return
           THEN 'Atividade finalizada pela última vez pelo analista em ' || own_time
       END AS note
FROM pieces
