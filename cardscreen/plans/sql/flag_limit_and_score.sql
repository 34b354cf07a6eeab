-- The limit rule and the score rule for every message with a card.
-- uses: typed_messages
SELECT seq, m.card_id, amount, c.card_id IS NOT NULL AS has_profile, ucl, credit_score,
       CASE WHEN NOT isnan(amount) THEN amount > coalesce(ucl, 0) END AS over_limit,
       coalesce(credit_score, 0) < 200 AS low_score
FROM typed_messages m LEFT JOIN card_lookup c ON m.card_id = c.card_id
WHERE m.card_id IS NOT NULL
