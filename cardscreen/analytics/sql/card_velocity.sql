-- Each transaction with its card's activity in the hour and day before.
-- uses: clean_history
SELECT b.seq, b.card_id, count(*) FILTER (a.txn_ts >= b.txn_ts - INTERVAL 1 HOUR) AS txns_1h, count(a.seq) AS txns_24h,
       round(coalesce(sum(a.amount), 0), 2) AS amount_24h, count(DISTINCT a.pos_id) AS terminals_24h,
       date_diff('second', b.previous, b.txn_ts) AS seconds_since_prev
FROM (SELECT *, max(txn_ts) OVER (PARTITION BY card_id ORDER BY txn_ts
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS previous
      FROM clean_history) b
LEFT JOIN clean_history a ON a.card_id = b.card_id AND a.txn_ts >= b.txn_ts - INTERVAL 24 HOUR AND a.txn_ts < b.txn_ts
GROUP BY b.seq, b.card_id, b.previous, b.txn_ts
