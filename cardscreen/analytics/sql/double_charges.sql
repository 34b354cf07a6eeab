-- Charges repeated at the same terminal within two minutes.
-- uses: clean_history
WITH gaps AS (
    SELECT *, lag(seq) OVER w AS prev_seq, date_diff('second', lag(txn_ts) OVER w, txn_ts) AS gap_seconds
    FROM clean_history WHERE pos_id IS NOT NULL AND amount > 0
    WINDOW w AS (PARTITION BY card_id, pos_id, amount ORDER BY txn_ts, seq)
)
SELECT seq, card_id, pos_id, amount, prev_seq, gap_seconds,
       last_value(if(gap_seconds <= 120, NULL, seq) IGNORE NULLS)
           OVER (PARTITION BY card_id, pos_id, amount ORDER BY txn_ts, seq) AS original_seq
FROM gaps
QUALIFY gap_seconds <= 120
