WITH names AS (
    SELECT zip_code_prefix AS zip,
           nullif(trim(regexp_replace(lower(strip_accents(city)), '[ -]+', ' ', 'g'), ' '), '') AS name,
           count(*) AS votes
    FROM typed_geolocation
    WHERE zip IS NOT NULL
    GROUP BY ALL
), cities AS (
    SELECT zip, first(name ORDER BY name IS NULL, votes DESC, name) AS city FROM names GROUP BY zip
), centres AS (
    SELECT zip, median(lat) AS median_lat, median(lng) AS median_lng FROM valid_points GROUP BY zip
)
SELECT zip AS zip_code_prefix, city, count(lat) AS valid_points, median_lat, median_lng,
       count(*) FILTER (abs(lat - median_lat) > 1 OR abs(lng - median_lng) > 1) AS stray_points
FROM cities LEFT JOIN centres USING (zip) LEFT JOIN valid_points USING (zip)
GROUP BY zip, city, median_lat, median_lng
