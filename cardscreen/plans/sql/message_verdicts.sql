-- Every message with its outcome and reason, starting from the stored profiles.
-- uses: message_inputs
WITH inputs AS (
    FROM message_inputs
), verdicts AS (
    -- include: verdicts_of_inputs
)
FROM verdicts
