-- Every message's typed fields.
-- uses: typed_messages
SELECT seq, card_id, member_id, amount, pos_id, postcode, transaction_dt, txn_ts, card_id IS NULL AS skipped
FROM typed_messages
