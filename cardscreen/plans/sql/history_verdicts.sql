-- Every history row with its outcome and reason.
-- uses: history_inputs
WITH inputs AS (
    FROM history_inputs
), verdicts AS (
    -- include: verdicts_of_inputs
)
FROM verdicts
