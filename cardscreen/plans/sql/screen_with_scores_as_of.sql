-- Every message's verdict under the score version in force at its arrival.
-- uses: typed_messages, score_version_history, postcode_directory
WITH inputs AS (
    SELECT m.*, credit_score, ucl, lat, lon,
           NULL::TIMESTAMP AS start_ts, NULL::DOUBLE AS start_lat, NULL::DOUBLE AS start_lon
    FROM typed_messages m
    LEFT JOIN card_member c USING (card_id)
    LEFT JOIN score_version_history v ON v.member_id = c.member_id
        AND arrived_at >= coalesce(valid_from, '-infinity') AND arrived_at < coalesce(valid_to, 'infinity')
    LEFT JOIN postcode_directory d ON d.postcode = place
), verdicts AS (
    -- include: verdicts_of_inputs
)
SELECT seq, card_id, credit_score, ucl, outcome, reason FROM verdicts
