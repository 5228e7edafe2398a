-- uses: worklist, worklist_schedule, reported_cases, phase_precedence, case_members
-- uses: critical_profile, review_comment, clean_case_text, local_stamps, business_days_open
-- uses: form_locations, late_closures
SELECT case_id, p.analyst, customer_code, customer_name, own_plan AS plan_name, profile, phase,
       process_name, complement_name, 'GESTÃO DE REDE NACIONAL' AS work_group, state_code, city,
       s.* EXCLUDE (case_id, opened_month, started_month),
       robot_stamp, status_stamp, last_update, 'ATIVO' AS robot_status, sla AS case_sla,
       CASE WHEN activity_due_at < TIMESTAMP '2026-06-10 11:00:00' THEN 'VENCIDO'
            WHEN activity_due_on = DATE '2026-06-10' THEN 'VENCENDO HOJE'
            WHEN activity_due_on = DATE '2026-06-11' THEN 'VENCENDO AMANHA'
            WHEN activity_due_on > DATE '2026-06-11' THEN 'NO PRAZO' END AS activity_sla,
       replaced_analyst, comment_text, clean_text,
       if(sla = 'VENCIDO' AND coalesce(l.blame, '') = '', 'SIM - GESTÃO DE REDE NACIONAL', l.blame)
           AS blame,
       business_days, backlog
FROM worklist w
JOIN reported_cases USING (case_id)
JOIN worklist_schedule s USING (case_id)
JOIN phase_precedence p USING (case_id)
JOIN case_members USING (case_id)
JOIN critical_profile USING (case_id)
JOIN review_comment USING (case_id)
JOIN clean_case_text USING (case_id)
JOIN local_stamps USING (case_id)
JOIN business_days_open USING (case_id)
JOIN form_locations USING (case_id, process_id)
LEFT JOIN late_closures l USING (case_id)
