-- Every row against the control limit of its card's last ten genuine amounts before it.
-- uses: clean_history
WITH numbered AS (
    SELECT *, count(*) FILTER (label = 'genuine') OVER (
        PARTITION BY card_id ORDER BY txn_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM clean_history
)
SELECT r.seq, r.card_id, r.label, count(g.seq)::INT AS n_prior,
       CASE WHEN count(g.seq) > 1 THEN avg(g.amount) + 3 * stddev_pop(g.amount) END AS ucl,
       r.amount - ucl > 0.0001 AS over_limit
FROM numbered r
LEFT JOIN numbered g ON g.card_id = r.card_id AND g.label = 'genuine'
    AND g.earlier BETWEEN r.earlier - 10 AND r.earlier - 1
GROUP BY r.seq, r.card_id, r.label, r.amount
