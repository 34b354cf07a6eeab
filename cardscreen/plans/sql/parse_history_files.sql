-- Every line below a header, read by column name, with its problem.
WITH split AS (
    SELECT seq, file_name, seq = min(seq) OVER (PARTITION BY file_name) AS is_header,
           list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM history_lines
), checked AS (
    SELECT l.seq, file_name, h.fields AS names,
           CASE WHEN list_sort(list_filter(h.fields, lambda n: list_contains(wanted, n))) <> wanted THEN 'bad_header'
                WHEN len(l.fields) <> len(h.fields) THEN 'malformed' END AS broken,
           CASE WHEN broken IS NULL THEN l.fields END AS fields
    FROM split l JOIN (
        SELECT *, ['amount', 'card_id', 'member_id', 'pos_id', 'postcode', 'status', 'transaction_dt'] AS wanted
        FROM split WHERE is_header
    ) h USING (file_name)
    WHERE NOT l.is_header
), texts AS (
    SELECT seq, file_name,
           nullif(fields[list_position(names, 'card_id')], '') AS card_id,
           nullif(fields[list_position(names, 'member_id')], '') AS member_id,
           nullif(fields[list_position(names, 'amount')], '') AS amount,
           nullif(fields[list_position(names, 'postcode')], '') AS postcode,
           nullif(fields[list_position(names, 'pos_id')], '') AS pos_id,
           nullif(fields[list_position(names, 'transaction_dt')], '') AS transaction_dt,
           nullif(fields[list_position(names, 'status')], '') AS status, broken
    FROM checked
), typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(card_id, ' *[+-]?[0-9]+ *') THEN try_cast(card_id AS BIGINT) END AS card_id,
        CASE WHEN regexp_full_match(member_id, ' *[+-]?[0-9]+ *') THEN try_cast(member_id AS BIGINT) END AS member_id,
        CASE WHEN regexp_full_match(pos_id, ' *[+-]?[0-9]+ *') THEN try_cast(pos_id AS BIGINT) END AS pos_id,
        CASE WHEN regexp_full_match(amount, ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)) *')
             THEN try_cast(amount AS DOUBLE) END AS amount)
    FROM texts
)
SELECT * EXCLUDE (broken), coalesce(broken, CASE WHEN card_id IS NULL THEN 'no_card' END) AS problem FROM typed
