-- Every message's verdict under the profile writes made up to its arrival.
-- uses: message_inputs
WITH seen AS (
    SELECT m.seq, arg_max([w.credit_score], w.seq) FILTER (list_contains(written, 'credit_score')) AS new_score,
           arg_max([w.ucl], w.seq) FILTER (list_contains(written, 'ucl')) AS new_ucl
    FROM message_inputs m JOIN lookup_writes w ON w.card_id = m.card_id AND epoch_us(written_at) <= epoch_us(arrived_at)
    GROUP BY m.seq
), inputs AS (
    SELECT m.* REPLACE (if(new_score IS NULL, credit_score, new_score[1]) AS credit_score,
                        if(new_ucl IS NULL, ucl, new_ucl[1]) AS ucl)
    FROM message_inputs m LEFT JOIN seen USING (seq)
), verdicts AS (
    -- include: verdicts_of_inputs
)
SELECT seq, card_id, credit_score, ucl, outcome, reason FROM verdicts
