-- Bookings, paid revenue, distance and revenue per mile of each route.
WITH b AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT DISTINCT * REPLACE (try_strptime(booking_time, '%Y-%m-%d %H:%M:%S') AS booking_time),
           booking_time AS time_text FROM bookings)
  WHERE booking_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
), paid AS (
  SELECT DISTINCT b.n FROM b
  JOIN payments p ON p.booking_id = b.booking_id AND p.payment_status = 'succeeded'
   AND try_strptime(p.payment_time, '%Y-%m-%d %H:%M:%S')
       BETWEEN b.booking_time AND b.booking_time + INTERVAL 1 HOUR
), routes AS (
  SELECT origin, destination, count(*) AS bookings, count(paid.n) AS paid,
         coalesce(sum(CASE WHEN paid.n IS NOT NULL THEN CAST(price AS DOUBLE) END), 0) AS revenue
  FROM b LEFT JOIN paid ON paid.n = b.n GROUP BY origin, destination
), measured AS (
  SELECT r.*, 2 * 3958.8 * asin(least(1, sqrt(
           pow(sin(radians(t.latitude - f.latitude) / 2), 2)
           + cos(radians(f.latitude)) * cos(radians(t.latitude))
             * pow(sin(radians(t.longitude - f.longitude) / 2), 2)))) AS distance_mi
  FROM routes r LEFT JOIN airports f ON f.airport_code = r.origin
                LEFT JOIN airports t ON t.airport_code = r.destination
)
SELECT *, revenue / nullif(distance_mi, 0) AS revenue_per_mile FROM measured
