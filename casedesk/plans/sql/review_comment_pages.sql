-- uses: worklist, handover_note, crm_request_pages, case_history_pages
SELECT 'CASE' AS kind, case_id::VARCHAR AS owner, 1::BIGINT AS page, note AS body,
       customer_code AS request_owner,
       (SELECT count(*) FROM crm_request_pages WHERE customer_code = w.customer_code)
           AS request_pages,
       customer_key AS history_owner,
       (SELECT count(*) FROM case_history_pages WHERE customer_key = w.customer_key)
           AS history_pages
FROM worklist w JOIN handover_note USING (case_id)
UNION ALL
SELECT 'REQUESTS', *, NULL, NULL, NULL, NULL FROM crm_request_pages
WHERE customer_code IN (SELECT customer_code FROM worklist)
UNION ALL
SELECT 'HISTORY', *, NULL, NULL, NULL, NULL FROM case_history_pages
WHERE customer_key IN (SELECT customer_key FROM worklist)
