-- The first copy of each timely message.
-- uses: routed_messages
SELECT seq, arrived_at, card_id, member_id, amount, pos_id, postcode, transaction_dt
FROM routed_messages WHERE route = 'timely'
QUALIFY row_number() OVER (PARTITION BY card_id, member_id, amount, pos_id, postcode, transaction_dt ORDER BY seq) = 1
