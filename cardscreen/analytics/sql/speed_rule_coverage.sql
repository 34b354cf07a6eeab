-- For each month, how often a missing location kept the speed rule from being applied.
-- uses: history_verdicts
SELECT strftime(txn_ts, '%Y-%m') AS txn_month, count(*) AS txns, count(*) FILTER (blind) AS skipped,
       skipped / txns AS skipped_share, count(*) FILTER (blind AND label = 'fraud') AS skipped_frauds,
       round(coalesce(sum(amount) FILTER (blind AND label = 'fraud' AND isfinite(amount)), 0), 2)
           AS skipped_fraud_amount
FROM (SELECT *, lag(seq) OVER w IS NOT NULL AND lat + lag(lat) OVER w IS NULL AS blind
      FROM history_verdicts WHERE early_reason IS NULL WINDOW w AS (PARTITION BY card_id ORDER BY seq))
GROUP BY txn_month
