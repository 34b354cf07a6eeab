-- Volume, fraud and loss by town, by area and overall.
-- uses: located_history
SELECT CASE grouping(a, t) WHEN 0 THEN 'town' WHEN 1 THEN 'area' ELSE 'total' END AS grain,
       coalesce(a, '(all)') AS area, coalesce(t, '(all)') AS town,
       count(*) AS txns, count(DISTINCT card_id) AS cards, count(*) FILTER (label = 'fraud') AS frauds,
       round(coalesce(sum(amount) FILTER (label = 'fraud'), 0), 2) AS fraud_amount,
       frauds / nullif(count(label), 0) AS fraud_rate
FROM (SELECT card_id, amount, label, coalesce(area, '(unknown)') AS a, coalesce(town, '(unknown)') AS t
      FROM located_history)
GROUP BY ROLLUP (a, t)
