-- Mean per site, pollutant, weekday (1 for Monday) and hour.
SELECT site, pollutant, isodow(datetime)::INT AS weekday, hour(datetime)::INT AS hour,
       avg(value) AS mean_value, count(*) AS n_readings
FROM (UNPIVOT air_quality ON pm25, pm10, no2 INTO NAME pollutant VALUE value)
WHERE NOT isnan(value)
GROUP BY ALL
