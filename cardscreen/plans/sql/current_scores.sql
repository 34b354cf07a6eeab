-- The members' scores and limits after their updates.
SELECT member_id, score AS credit_score, ucl
FROM (FROM member_score UNION ALL BY NAME FROM score_updates)
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY seq IS NULL, seq DESC) = 1
