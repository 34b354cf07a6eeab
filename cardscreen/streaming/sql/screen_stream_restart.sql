-- Each card's last judged message, with its counts by outcome.
-- uses: message_verdicts
SELECT card_id, member_id, amount, postcode, pos_id, transaction_dt, outcome AS status,
       count(*) FILTER (outcome = 'genuine') OVER w AS genuine_count,
       count(*) FILTER (outcome = 'fraud') OVER w AS fraud_count,
       count(*) FILTER (outcome = 'rejected') OVER w AS rejected_count
FROM message_verdicts
WINDOW w AS (PARTITION BY card_id)
QUALIFY seq = max(seq) FILTER (outcome <> 'rejected') OVER w
