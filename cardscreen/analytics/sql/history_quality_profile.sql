-- Null, invalid and distinct values in each column of the history.
-- uses: history_inputs
SELECT 'card_id' AS column_name, count(*) AS total_rows, count(*) - count(card_id) AS null_rows,
       count(card_id) FILTER (card_id NOT IN (SELECT card_id FROM card_member)) AS invalid_rows,
       count(DISTINCT card_id) AS distinct_values FROM history_inputs
UNION ALL
SELECT 'member_id' AS column_name, count(*) AS total_rows, count(*) - count(member_id) AS null_rows,
       count(member_id) FILTER (member_id NOT IN (SELECT member_id FROM member_score)) AS invalid_rows,
       count(DISTINCT member_id) AS distinct_values FROM history_inputs
UNION ALL
SELECT 'amount' AS column_name, count(*) AS total_rows, count(*) - count(amount) AS null_rows,
       count(amount) FILTER (NOT isfinite(amount)) AS invalid_rows,
       count(DISTINCT amount) AS distinct_values FROM history_inputs
UNION ALL
SELECT 'postcode' AS column_name, count(*) AS total_rows, count(*) - count(postcode) AS null_rows,
       count(postcode) FILTER (lat IS NULL) AS invalid_rows,
       count(DISTINCT postcode) AS distinct_values FROM history_inputs
UNION ALL
SELECT 'pos_id' AS column_name, count(*) AS total_rows, count(*) - count(pos_id) AS null_rows,
       count(pos_id) FILTER (false) AS invalid_rows,
       count(DISTINCT pos_id) AS distinct_values FROM history_inputs
UNION ALL
SELECT 'transaction_dt' AS column_name, count(*) AS total_rows, count(*) - count(transaction_dt) AS null_rows,
       count(transaction_dt) FILTER (txn_ts IS NULL) AS invalid_rows,
       count(DISTINCT transaction_dt) AS distinct_values FROM history_inputs
UNION ALL
SELECT 'status' AS column_name, count(*) AS total_rows, count(*) - count(status) AS null_rows,
       count(status) FILTER (label IS NULL) AS invalid_rows,
       count(DISTINCT status) AS distinct_values FROM history_inputs
