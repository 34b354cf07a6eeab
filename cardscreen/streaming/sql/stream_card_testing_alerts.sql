-- The ten-minute intervals in which a terminal probed four cards or more.
-- uses: routed_messages
SELECT pos_id, time_bucket(INTERVAL 10 MINUTE, txn_ts) AS window_start,
       count(DISTINCT card_id) FILTER (amount > 0 AND amount <= 2) AS probe_cards,
       count(*) FILTER (amount > 0 AND amount <= 2) AS probes, count(*) AS messages
FROM routed_messages WHERE route = 'timely' AND pos_id IS NOT NULL
GROUP BY ALL HAVING probe_cards >= 4
