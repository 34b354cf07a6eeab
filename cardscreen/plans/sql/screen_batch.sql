-- The verdict on every history row.
-- uses: history_verdicts
SELECT seq, card_id, amount, outcome, reason FROM history_verdicts
