-- uses: worklist
SELECT * EXCLUDE (complement_id, customer_key, closing_note, card_group) FROM worklist
