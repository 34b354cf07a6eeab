-- The positions against which three or more genuine purchases were refused as too fast.
-- uses: history_verdicts
SELECT a.card_id, a.seq AS anchor_seq, a.txn_ts AS anchor_ts, count(*) AS refused,
       round(coalesce(sum(b.amount) FILTER (isfinite(b.amount)), 0), 2) AS refused_amount,
       max(b.txn_ts) AS last_refused_ts,
       CASE WHEN a.label = 'fraud' THEN 'approved_fraud'
            WHEN max(b.txn_ts) <= a.txn_ts THEN 'dated_ahead' ELSE 'distance' END AS cause
FROM (FROM history_verdicts WHERE reason = 'too_fast' AND label = 'genuine') b
ASOF JOIN (FROM history_verdicts WHERE outcome = 'genuine') a ON a.card_id = b.card_id AND b.seq > a.seq
GROUP BY a.card_id, a.seq, a.txn_ts, a.label HAVING count(*) >= 3
