-- Recorded fraud by band of credit score.
-- uses: clean_history, card_limits
SELECT *, frauds / labelled AS fraud_rate,
       sum(frauds) OVER (ORDER BY band_start) / nullif(sum(frauds) OVER (), 0) AS fraud_share_upto,
       sum(labelled - frauds) OVER (ORDER BY band_start) / nullif(sum(labelled - frauds) OVER (), 0)
           AS genuine_share_upto
FROM (SELECT floor(coalesce(credit_score, 0) / 50)::BIGINT * 50 AS band_start, count(*) AS labelled,
             count(DISTINCT card_id) AS cards, count(*) FILTER (label = 'fraud') AS frauds
      FROM clean_history LEFT JOIN card_limits USING (card_id) WHERE label IS NOT NULL GROUP BY ALL)
