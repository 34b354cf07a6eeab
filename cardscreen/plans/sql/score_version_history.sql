-- The dated versions of each member's score and limit.
WITH states AS (
    SELECT member_id, score, ucl, NULL::TIMESTAMP AS valid_from FROM member_score
    UNION ALL
    SELECT member_id, score, ucl, make_timestamp(epoch_us(changed_at)) FROM score_updates
    WHERE member_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id, changed_at ORDER BY seq DESC) = 1
), changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR score IS DISTINCT FROM lag(score) OVER w OR ucl IS DISTINCT FROM lag(ucl) OVER w
)
SELECT member_id, (row_number() OVER v)::INT AS version_no, score AS credit_score, ucl, valid_from,
       lead(valid_from) OVER v AS valid_to
FROM changes
WINDOW v AS (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)
