-- Every history row with its parsed time, postcode key and label.
SELECT *,
       CASE WHEN regexp_full_match(transaction_dt, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
            THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS txn_ts,
       CASE WHEN regexp_full_match(postcode, '[0-9]{1,4}') THEN lpad(postcode, 5, '0')
            ELSE nullif(postcode, '') END AS place,
       CASE WHEN lower(trim(status, ' ')) IN ('fraud', 'genuine') THEN lower(trim(status, ' ')) END AS label
FROM txn_history
