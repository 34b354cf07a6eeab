-- Scores and limits as they stood at the start of 8 March 2024.
SELECT card_id,
       last(credit_score ORDER BY seq NULLS FIRST) FILTER (list_contains(written, 'credit_score')) AS score,
       last(ucl ORDER BY seq NULLS FIRST) FILTER (list_contains(written, 'ucl')) AS spend_limit,
       max(seq) FILTER (list_contains(written, 'credit_score')) AS score_write_seq,
       max(seq) FILTER (list_contains(written, 'ucl')) AS limit_write_seq
FROM (SELECT *, ['credit_score', 'ucl'] AS written FROM card_lookup
      UNION ALL BY NAME FROM lookup_writes WHERE written_at < TIMESTAMPTZ '2024-03-08 00:00:00+00')
WHERE list_has_any(written, ['credit_score', 'ucl', 'postcode', 'transaction_dt'])
GROUP BY card_id
