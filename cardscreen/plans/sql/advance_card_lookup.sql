-- The lookup table with each card at its last genuine message.
-- uses: message_verdicts
WITH moved AS (
    SELECT card_id, postcode, transaction_dt FROM message_verdicts WHERE outcome = 'genuine'
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY seq DESC) = 1
)
SELECT card_id, credit_score, ucl, moved.postcode, moved.transaction_dt, true AS advanced
FROM card_lookup JOIN moved USING (card_id)
UNION ALL SELECT *, false FROM card_lookup ANTI JOIN moved USING (card_id)
