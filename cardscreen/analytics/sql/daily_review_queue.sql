-- Each day's 100 cards with the most money flagged.
-- uses: message_verdicts
SELECT review_date,
       (row_number() OVER (PARTITION BY review_date ORDER BY flagged_amount DESC, first_seq))::INT AS queue_rank,
       repeat('*', length(digits) - 4) || right(digits, 4) AS masked_card,
       alerts, flagged_amount, first_seq, first_reason
FROM (SELECT arrived_at::DATE AS review_date, card_id::VARCHAR AS digits, count(*) AS alerts,
             round(coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0), 0), 2) AS flagged_amount,
             min(seq) AS first_seq, arg_min(reason, seq) AS first_reason
      FROM message_verdicts WHERE outcome = 'fraud' GROUP BY ALL)
QUALIFY queue_rank <= 100
