-- For each unbroken run of fraud, the first alert that the rules raised in it.
-- uses: clean_history, history_verdicts
WITH runs AS (
    SELECT *, count(*) FILTER (label = 'genuine') OVER (PARTITION BY card_id ORDER BY txn_ts, seq) AS run
    FROM clean_history JOIN (SELECT seq, reason FROM history_verdicts) USING (seq)
)
SELECT card_id, (row_number() OVER (PARTITION BY card_id ORDER BY run))::INT AS episode_no, count(*) AS txns,
       first(reason ORDER BY txn_ts, seq) FILTER (reason IS NOT NULL) AS first_rule,
       date_diff('second', min(txn_ts), min(txn_ts) FILTER (reason IS NOT NULL)) AS delay_seconds,
       count(*) FILTER (reason IS NULL) AS approved_txns,
       round(coalesce(sum(amount) FILTER (reason IS NULL), 0), 2) AS approved_amount
FROM runs WHERE label = 'fraud'
GROUP BY card_id, run
