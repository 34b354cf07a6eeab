-- The messages whose outcome differs when each card's are taken in time order.
-- uses: message_inputs, message_verdicts
WITH inputs AS (
    SELECT *, txn_ts AS turn FROM message_inputs
), verdicts AS (
    -- include: verdicts_of_inputs
)
SELECT seq, t.card_id, t.txn_ts, a.outcome AS arrival_outcome, t.outcome AS time_outcome
FROM verdicts t JOIN message_verdicts a USING (seq)
WHERE a.outcome <> t.outcome
