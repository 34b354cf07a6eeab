-- Each card's control limit from its ten latest genuine amounts.
-- uses: clean_history
SELECT card_id, count(*)::INT AS n_used, avg(amount) AS mean_amount, stddev_pop(amount) AS sd_amount,
       mean_amount + 3 * sd_amount AS ucl
FROM (FROM clean_history WHERE label = 'genuine'
      QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY txn_ts DESC, seq DESC) <= 10)
GROUP BY card_id
