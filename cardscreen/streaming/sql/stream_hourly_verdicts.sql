-- Messages and money by hour and verdict.
-- uses: message_verdicts
SELECT *, messages / sum(messages) OVER (PARTITION BY hour_start) AS hour_share
FROM (SELECT date_trunc('hour', arrived_at) AS hour_start, coalesce(reason, 'genuine') AS verdict, count(*) AS messages,
             round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS total_amount
      FROM message_verdicts GROUP BY ALL)
