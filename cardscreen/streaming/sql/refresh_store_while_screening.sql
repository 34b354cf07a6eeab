-- The lookup table and each card's verdicts, when scores and limits are refreshed on 8 March 2024.
-- uses: message_inputs, current_members, current_scores
WITH fresh AS (
    SELECT card_id, {'score': credit_score, 'ucl': ucl} AS renewed
    FROM current_members JOIN current_scores USING (member_id)
), inputs AS (
    SELECT * EXCLUDE (renewed, sees)
             REPLACE (if(sees, renewed.score, credit_score) AS credit_score, if(sees, renewed.ucl, ucl) AS ucl)
    FROM (SELECT *, renewed IS NOT NULL AND seq >= (
              SELECT min(seq) FROM txn_messages WHERE epoch_us(arrived_at) >= epoch_us(TIMESTAMP '2024-03-08')) AS sees
          FROM message_inputs LEFT JOIN fresh USING (card_id))
), verdicts AS (
    -- include: verdicts_of_inputs
), tallies AS (
    SELECT card_id, count(*) FILTER (outcome = 'genuine') AS genuine, count(*) FILTER (outcome = 'fraud') AS frauds,
           arg_max([postcode, transaction_dt], seq) FILTER (outcome = 'genuine') AS moved
    FROM verdicts GROUP BY card_id
)
SELECT card_id, if(renewed IS NULL, credit_score, renewed.score) AS credit_score,
       if(renewed IS NULL, ucl, renewed.ucl) AS ucl, if(moved IS NULL, postcode, moved[1]) AS postcode,
       if(moved IS NULL, transaction_dt, moved[2]) AS transaction_dt,
       coalesce(genuine, 0) AS genuine_count, coalesce(frauds, 0) AS fraud_count
FROM card_lookup FULL JOIN fresh USING (card_id) LEFT JOIN tallies USING (card_id)
