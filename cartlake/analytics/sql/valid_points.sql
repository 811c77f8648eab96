SELECT DISTINCT zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
FROM typed_geolocation
WHERE zip IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
