-- The worklist cases that are not withheld, with their report group and deadline bucket.
-- uses: worklist, assignee_status, case_deadlines
SELECT case_id, analyst, sla,
       if(coalesce(trim(process_name, ' '), '') = '', 'SEM PROCESSO',
          coalesce(w.card_group, 'SEM MAPEAMENTO')) AS card_group
FROM worklist w JOIN assignee_status USING (case_id) JOIN case_deadlines USING (case_id)
WHERE NOT withheld
