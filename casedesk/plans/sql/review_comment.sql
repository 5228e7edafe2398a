-- uses: worklist, handover_note, crm_request_lines, case_history_lines
SELECT case_id,
       concat(note || e'\n\n',
              'OPERADORA360 :',
              e'\n' || r.lines_text,
              e'\n\n\n\n\nWORKFLOW:\n' || h.lines_text) AS comment_text
FROM worklist
JOIN handover_note USING (case_id)
LEFT JOIN crm_request_lines r USING (customer_code)
LEFT JOIN case_history_lines h USING (customer_key)
