-- Each card's spending sessions.
-- uses: routed_messages
WITH marked AS (
    SELECT *, date_diff('second', lag(txn_ts) OVER (PARTITION BY card_id ORDER BY txn_ts), txn_ts) > 1800 AS opens
    FROM routed_messages WHERE route = 'timely'
)
SELECT card_id, min(txn_ts) AS start_ts, max(txn_ts) AS end_ts, count(*) AS messages,
       round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS total_amount
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY txn_ts) AS session_no FROM marked)
GROUP BY card_id, session_no
