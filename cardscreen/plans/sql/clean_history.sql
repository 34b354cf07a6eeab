-- The valid history rows, without repeats.
-- uses: typed_history
SELECT seq, card_id, member_id, amount, place AS postcode, pos_id, txn_ts, label, strftime(txn_ts, '%Y-%m') AS txn_month
FROM typed_history
WHERE card_id IS NOT NULL AND isfinite(amount) AND txn_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id, member_id, amount, pos_id, place, txn_ts ORDER BY seq) = 1
