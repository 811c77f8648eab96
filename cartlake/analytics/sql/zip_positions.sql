-- In radians.
SELECT zip, radians(avg(lat)) AS lat, radians(avg(lng)) AS lng FROM valid_points GROUP BY zip
