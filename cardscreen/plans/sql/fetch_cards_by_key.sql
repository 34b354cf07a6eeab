-- The current profiles of the first and last card, of each day's last written card, and of an unknown one.
-- uses: apply_lookup_writes
WITH asked AS (
    SELECT unnest([min(card_id), max(card_id), -1]) AS card_id FROM card_lookup
    UNION SELECT arg_max(card_id, seq) FROM lookup_writes GROUP BY make_timestamp(epoch_us(written_at))::DATE
)
SELECT asked.card_id, stored.card_id IS NOT NULL AS found, credit_score, ucl, postcode, transaction_dt
FROM asked LEFT JOIN apply_lookup_writes stored ON stored.card_id = asked.card_id
WHERE asked.card_id IS NOT NULL
