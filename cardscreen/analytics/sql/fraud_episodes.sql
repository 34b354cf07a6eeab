-- Each card's unbroken runs of fraud.
-- uses: clean_history
WITH runs AS (
    SELECT *, count(*) FILTER (label = 'genuine') OVER w AS run,
           max(txn_ts) FILTER (label = 'genuine') OVER w AS last_genuine_ts
    FROM clean_history WINDOW w AS (PARTITION BY card_id ORDER BY txn_ts, seq)
)
SELECT card_id, (row_number() OVER (PARTITION BY card_id ORDER BY run))::INT AS episode_no,
       min(txn_ts) AS start_ts, max(txn_ts) AS end_ts, count(*) AS txns, round(sum(amount), 2) AS loss,
       count(DISTINCT pos_id) AS terminals, last_genuine_ts
FROM runs WHERE label = 'fraud'
GROUP BY card_id, run, last_genuine_ts
