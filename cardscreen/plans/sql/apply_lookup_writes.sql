-- The lookup table after all partial writes.
SELECT card_id,
       last(credit_score ORDER BY seq NULLS FIRST) FILTER (list_contains(written, 'credit_score')) AS credit_score,
       last(ucl ORDER BY seq NULLS FIRST) FILTER (list_contains(written, 'ucl')) AS ucl,
       last(postcode ORDER BY seq NULLS FIRST) FILTER (list_contains(written, 'postcode')) AS postcode,
       last(transaction_dt ORDER BY seq NULLS FIRST) FILTER (list_contains(written, 'transaction_dt')) AS transaction_dt
FROM (SELECT *, ['credit_score', 'ucl', 'postcode', 'transaction_dt'] AS written FROM card_lookup
      UNION ALL BY NAME FROM lookup_writes)
WHERE list_has_any(written, ['credit_score', 'ucl', 'postcode', 'transaction_dt'])
GROUP BY card_id
