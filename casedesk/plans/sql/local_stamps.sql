-- uses: worklist
WITH instants AS (
    SELECT case_id,
           timezone('UTC', assigned_at) AS assigned,
           timezone('UTC', coalesce(w.updated_at, started_at::DATE::TIMESTAMP)) AS touched
    FROM worklist w JOIN anchors USING (case_id)
)
SELECT case_id,
       strftime(timezone('America/Sao_Paulo', coalesce(assigned, touched)), '%d/%m/%Y %H:%M:%S')
           AS robot_stamp,
       strftime(timezone('America/Sao_Paulo', touched), '%d/%m/%Y %H:%M:%S') AS status_stamp
FROM instants
