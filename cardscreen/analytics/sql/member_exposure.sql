-- Each member's approved and flagged spending.
-- uses: history_verdicts
SELECT c.member_id, count(DISTINCT c.card_id) AS cards, s.score AS credit_score,
       count(*) FILTER (outcome = 'genuine') AS genuine_txns, count(*) FILTER (outcome = 'fraud') AS fraud_txns,
       round(coalesce(sum(amount) FILTER (isfinite(amount) AND outcome = 'genuine'), 0), 2) AS genuine_amount,
       round(coalesce(sum(amount) FILTER (isfinite(amount) AND outcome = 'fraud'), 0), 2) AS fraud_amount,
       count(DISTINCT c.card_id) FILTER (outcome = 'fraud') AS flagged_cards
FROM card_member c
LEFT JOIN member_score s ON s.member_id = c.member_id
LEFT JOIN history_verdicts v ON v.card_id = c.card_id
WHERE c.member_id IS NOT NULL
GROUP BY c.member_id, s.score
