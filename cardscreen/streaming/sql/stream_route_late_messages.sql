-- Every message's delay and route.
-- uses: routed_messages
SELECT seq, card_id, txn_ts, delay_seconds, route FROM routed_messages
