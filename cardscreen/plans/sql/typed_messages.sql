-- Every message with its decoded fields, parsed time and postcode key.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(try(decode(payload))) THEN decode(payload) END AS body FROM txn_messages
), fields AS (
    SELECT seq, topic_partition, make_timestamp(epoch_us(arrived_at)) AS arrived_at, octet_length(payload) AS n_bytes,
           CASE WHEN json_type(body, '$.card_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.card_id' AS BIGINT) END AS card_id,
           CASE WHEN json_type(body, '$.member_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.member_id' AS BIGINT) END AS member_id,
           CASE WHEN json_type(body, '$.pos_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.pos_id' AS BIGINT) END AS pos_id,
           CASE WHEN json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (body ->> '$.amount') = 'NaN'
                THEN try_cast(body ->> '$.amount' AS DOUBLE) END AS amount,
           body ->> '$.postcode' AS postcode, body ->> '$.transaction_dt' AS transaction_dt
    FROM objects
)
SELECT *,
       CASE WHEN regexp_full_match(transaction_dt, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
            THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS txn_ts,
       CASE WHEN regexp_full_match(postcode, '[0-9]{1,4}') THEN lpad(postcode, 5, '0')
            ELSE nullif(postcode, '') END AS place
FROM fields
