-- The third fraud verdict of each unbroken run.
-- uses: message_verdicts
WITH runs AS (
    SELECT *, count(*) FILTER (outcome = 'genuine') OVER (PARTITION BY card_id ORDER BY seq) AS run
    FROM message_verdicts
), thirds AS (
    SELECT *, min(seq) OVER w AS first_seq FROM runs WHERE outcome = 'fraud'
    WINDOW w AS (PARTITION BY card_id, run ORDER BY seq) QUALIFY row_number() OVER w = 3
)
SELECT seq, card_id, row_number() OVER (PARTITION BY card_id ORDER BY seq) AS alert_no, first_seq, arrived_at, reason
FROM thirds
