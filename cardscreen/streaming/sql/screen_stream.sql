-- The audit log of stream screening.
-- uses: message_verdicts
SELECT seq, card_id, member_id, amount, pos_id, postcode, transaction_dt, outcome, reason FROM message_verdicts
