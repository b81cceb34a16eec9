-- The readings with exact repeated rows reduced to one copy.
SELECT DISTINCT datetime, site, pm25, pm10, no2 FROM air_quality
