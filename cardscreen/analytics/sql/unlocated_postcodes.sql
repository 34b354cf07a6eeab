-- The postcodes in use that cannot be located.
-- uses: typed_history, typed_messages, postcode_directory
SELECT place AS postcode, if(located IS NULL, 'unknown', 'no_coordinates') AS cause,
       count(*) FILTER (NOT streamed) AS history_rows, count(*) FILTER (streamed) AS message_rows,
       count(DISTINCT card_id) AS cards
FROM (SELECT card_id, place, false AS streamed FROM typed_history
      UNION ALL SELECT card_id, place, true FROM typed_messages)
LEFT JOIN postcode_directory d ON d.postcode = place
WHERE card_id IS NOT NULL AND place IS NOT NULL AND located IS NOT TRUE
GROUP BY place, located
