-- The cards whose stored profile disagrees with the sources.
-- uses: card_limits
SELECT coalesce(c.card_id, s.card_id) AS card_id,
       CASE WHEN c.card_id IS NULL THEN 'missing' WHEN s.card_id IS NULL THEN 'orphaned'
            WHEN c.credit_score IS DISTINCT FROM s.credit_score
            THEN if(c.ucl IS DISTINCT FROM s.ucl, 'stale_both', 'stale_score')
            WHEN c.ucl IS DISTINCT FROM s.ucl THEN 'stale_ucl' END AS finding,
       c.credit_score AS stored_score, c.ucl AS stored_ucl, s.credit_score AS source_score, s.ucl AS source_ucl
FROM card_lookup c FULL JOIN card_limits s ON c.card_id = s.card_id
WHERE finding IS NOT NULL
