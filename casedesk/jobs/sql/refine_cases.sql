-- uses: worklist, worklist_schedule, phase_review, case_members, form_amounts, plain_notes
SELECT case_id, r.analyst, r.phase, review_note, reason, process_id, process_name, complement_id,
       complement_name, agent_id, agent_name, description, customer_code, customer_name,
       customer_label, member_code, member_name, member_label, plan_name, kinship, member_type,
       joined_on, left_on,
       if(process_id <> '8201', 0, refund) AS refund,
       if(process_id IN ('6298', '8201'), 0, invoice) AS invoice,
       discount, reversal,
       if(process_id <> '8201', NULL, refund_ref) AS refund_ref,
       note,
       s.* EXCLUDE (case_id),
       DATE '2026-06-10' - activity_due_on AS days_past_due,
       CASE WHEN days_past_due > 0 THEN 'VENCIDO'
            WHEN days_past_due = 0 THEN 'VENCENDO HOJE'
            WHEN days_past_due = -1 THEN 'VENCENDO AMANHA'
            WHEN days_past_due < -1 THEN 'NO PRAZO' END AS sla,
       started_on + CASE isodow(started_on + 4) WHEN 6 THEN 5 WHEN 7 THEN 6 ELSE 4 END
           AS customer_limit,
       w.updated_at
FROM worklist w
JOIN worklist_schedule s USING (case_id)
JOIN phase_review r USING (case_id)
JOIN anchors USING (case_id)
JOIN case_members USING (case_id)
JOIN form_amounts USING (case_id)
LEFT JOIN plain_notes USING (closing_note)
