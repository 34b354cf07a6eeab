-- The clean history with what the directory says about each postcode.
-- uses: clean_history, postcode_directory
FROM clean_history LEFT JOIN postcode_directory USING (postcode)
