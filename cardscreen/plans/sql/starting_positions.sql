-- Each stored profile with the time and coordinates of its position.
-- uses: postcode_directory
SELECT card_id, credit_score, ucl, lat AS start_lat, lon AS start_lon,
       CASE WHEN regexp_full_match(transaction_dt, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
            THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS start_ts
FROM card_lookup c LEFT JOIN postcode_directory d ON d.postcode =
    CASE WHEN regexp_full_match(c.postcode, '[0-9]{1,4}') THEN lpad(c.postcode, 5, '0') ELSE nullif(c.postcode, '') END
