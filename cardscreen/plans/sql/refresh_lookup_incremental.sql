-- The cards whose profile the updates change.
-- uses: card_limits, current_members, current_scores
SELECT m.card_id, m.member_id,
       CASE WHEN o.card_id IS NULL THEN 'added' WHEN s.member_id IS NULL THEN 'orphaned'
            ELSE 'changed' END AS change_kind,
       o.credit_score AS old_score, o.ucl AS old_ucl, s.credit_score AS new_score, s.ucl AS new_ucl
FROM current_members m
LEFT JOIN current_scores s ON m.member_id = s.member_id
LEFT JOIN card_limits o ON m.card_id = o.card_id
WHERE (o.card_id IS NULL) <> (s.member_id IS NULL)
   OR o.credit_score IS DISTINCT FROM s.credit_score OR o.ucl IS DISTINCT FROM s.ucl
