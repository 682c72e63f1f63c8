-- Trip distance and local-time features with their codes.
WITH t AS (
  SELECT key, 2 * 6371.0 * atan2(sqrt(pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2)),
        sqrt(1 - (pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2)))) AS distance_km, try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') - INTERVAL 4 HOUR AS lt FROM trips),
f AS (SELECT key, distance_km, CAST(hour(lt) AS INTEGER) AS hour,
        CASE WHEN hour(lt) < 12 THEN 'AM' WHEN lt IS NOT NULL THEN 'PM' END AS am_pm, strftime(lt, '%a') AS weekday FROM t),
h AS (SELECT hour, CAST(dense_rank() OVER (ORDER BY hour) - 1 AS INTEGER) AS hour_code FROM (SELECT DISTINCT hour FROM f WHERE hour IS NOT NULL)),
a AS (SELECT am_pm, CAST(dense_rank() OVER (ORDER BY am_pm) - 1 AS INTEGER) AS am_pm_code FROM (SELECT DISTINCT am_pm FROM f WHERE am_pm IS NOT NULL)),
wd AS (SELECT weekday, CAST(dense_rank() OVER (ORDER BY weekday) - 1 AS INTEGER) AS weekday_code FROM (SELECT DISTINCT weekday FROM f WHERE weekday IS NOT NULL))
SELECT f.key, f.distance_km, f.hour, f.am_pm, f.weekday, h.hour_code, a.am_pm_code, wd.weekday_code
FROM f LEFT JOIN h USING (hour) LEFT JOIN a USING (am_pm) LEFT JOIN wd USING (weekday)
