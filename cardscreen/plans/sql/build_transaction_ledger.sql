-- Each card's history and judged messages, numbered.
-- uses: clean_history, message_verdicts
SELECT origin, seq, card_id, row_number() OVER w AS entry_no, amount, pos_id, postcode, txn_ts, status,
       count(*) FILTER (status = 'fraud') OVER w AS frauds_so_far
FROM (SELECT 'history' AS origin, seq, card_id, amount, pos_id, postcode, txn_ts, label AS status FROM clean_history
      UNION ALL
      SELECT 'stream', seq, card_id, amount, pos_id, place, txn_ts, outcome
      FROM message_verdicts WHERE outcome <> 'rejected')
WINDOW w AS (PARTITION BY card_id ORDER BY origin, seq)
