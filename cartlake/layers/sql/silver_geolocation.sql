SELECT DISTINCT * FROM typed_geolocation
