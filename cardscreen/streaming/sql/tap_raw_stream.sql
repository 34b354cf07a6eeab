-- Every message, undecoded.
SELECT seq, topic_partition, make_timestamp(epoch_us(arrived_at)) AS arrived_at, decode(payload) AS raw_value,
       octet_length(payload)::INT AS n_bytes
FROM txn_messages
