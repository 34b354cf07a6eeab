-- Every ordered pair of located postcodes at most 25 km apart.
-- uses: postcode_directory
SELECT a.postcode, b.postcode AS neighbour
FROM postcode_directory a JOIN postcode_directory b ON b.lat BETWEEN a.lat - 0.23 AND a.lat + 0.23
WHERE 111.18957696 * degrees(2 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) <= 25
