-- The history's verdict counts under twelve combinations of thresholds.
-- uses: history_inputs
WITH grid AS (
    FROM unnest([1, 2]) a(limit_factor), unnest([200, 300]) b(min_score), unnest([250, 500, 900]) c(max_kmh)
), inputs AS (
    SELECT * REPLACE (ucl * limit_factor AS ucl), concat_ws(' ', limit_factor, min_score, max_kmh) AS trial
    FROM history_inputs, grid
), verdicts AS (
    -- include: verdicts_of_inputs
)
SELECT limit_factor, min_score, max_kmh,
       count(*) FILTER (outcome = 'genuine') AS genuine, count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (reason = 'over_limit') AS over_limit, count(*) FILTER (reason = 'low_score') AS low_score,
       count(*) FILTER (reason = 'too_fast') AS too_fast,
       count(*) FILTER (outcome = 'fraud' AND label = 'fraud') AS caught
FROM grid LEFT JOIN verdicts USING (limit_factor, min_score, max_kmh)
GROUP BY ALL
