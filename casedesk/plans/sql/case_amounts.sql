-- uses: listed_cases, form_amounts
SELECT case_id,
       if(process_id <> '8201', 0, refund) AS refund,
       if(process_id IN ('6298', '8201'), 0, invoice) AS invoice,
       discount, reversal,
       if(process_id <> '8201', NULL, refund_ref) AS refund_ref
FROM listed_cases JOIN form_amounts USING (case_id)
