-- The cards in the messages that have no profile.
-- uses: typed_messages, card_limits
SELECT card_id,
       CASE WHEN card_id NOT IN (SELECT card_id FROM card_member) THEN 'unregistered'
            WHEN card_id NOT IN (SELECT card_id FROM card_limits) THEN 'no_score' ELSE 'not_built' END AS cause,
       count(*) AS messages, round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS total_amount,
       min(seq) AS first_seq
FROM typed_messages ANTI JOIN card_lookup USING (card_id)
WHERE card_id IS NOT NULL
GROUP BY card_id
