SELECT zip AS zip_code_prefix, count(*) AS point_count, avg(lat) AS avg_lat, avg(lng) AS avg_lng
FROM valid_points
GROUP BY zip
