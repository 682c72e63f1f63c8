-- Distance-based fare prediction, absolute error and RMSE.
WITH p AS (
  SELECT key, fare_amount, 2.5 + 1.5 * (2 * 6371.0 * atan2(sqrt(pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2)),
        sqrt(1 - (pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2))))) AS prediction FROM trips
  WHERE fare_amount IS NOT NULL AND pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
    AND dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL)
SELECT key, fare_amount, prediction, abs(prediction - fare_amount) AS abs_error,
       sqrt(AVG(pow(prediction - fare_amount, 2)) OVER ()) AS rmse FROM p
