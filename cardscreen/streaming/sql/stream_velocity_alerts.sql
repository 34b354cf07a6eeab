-- The sliding ten-minute windows in which a card was used three times or more.
-- uses: routed_messages
SELECT card_id, time_bucket(INTERVAL 5 MINUTE, txn_ts) - to_minutes(back) AS window_start, count(*) AS messages,
       round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS total_amount,
       max(amount) FILTER (isfinite(amount)) AS max_amount
FROM routed_messages, unnest([0, 5]) t(back) WHERE route = 'timely'
GROUP BY ALL HAVING count(*) >= 3
