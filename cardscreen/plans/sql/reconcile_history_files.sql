-- What became of each delivered file's lines.
-- uses: parse_history_files
WITH lines AS (
    SELECT *, problem IS NULL AS good,
           seq > min(seq) OVER (PARTITION BY card_id, member_id, amount, postcode, pos_id, transaction_dt, status)
               AS seen,
           seq = max(seq) OVER (PARTITION BY card_id) AS newest
    FROM parse_history_files
)
SELECT file_name, count(seq) AS lines_read, count(*) FILTER (good) AS accepted,
       count(*) FILTER (problem = 'bad_header') AS bad_header, count(*) FILTER (problem = 'malformed') AS malformed,
       count(*) FILTER (problem = 'no_card') AS no_card, count(*) FILTER (good AND seen) AS seen_before,
       count(DISTINCT card_id) AS cards, count(*) FILTER (good AND newest) AS surviving
FROM (SELECT DISTINCT file_name FROM history_lines) LEFT JOIN lines USING (file_name)
GROUP BY file_name
