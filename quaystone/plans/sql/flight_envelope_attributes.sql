-- Topic, key, event time and attributes of each published flight envelope.
WITH b AS (
  SELECT *, try_strptime(booking_time, '%Y-%m-%d %H:%M:%S') AS ts FROM bookings
), p AS (
  SELECT *, try_strptime(payment_time, '%Y-%m-%d %H:%M:%S') AS ts FROM payments
)
SELECT 'bookings' AS topic, encode(booking_id) AS key, ts AS event_timestamp,
       MAP {'booking_id': [encode(booking_id)], 'customer_id': [encode(customer_id)],
            'flight_id': [encode(flight_id)],
            'event_timestamp': [encode(strftime(ts, '%Y-%m-%d %H:%M:%S'))],
            'origin': [encode(origin)], 'destination': [encode(destination)],
            'price': [encode(CAST(price AS VARCHAR))]} AS attributes
FROM b
UNION ALL
SELECT 'payments', encode(payment_id), ts,
       MAP {'payment_id': [encode(payment_id)], 'booking_id': [encode(booking_id)],
            'event_timestamp': [encode(strftime(ts, '%Y-%m-%d %H:%M:%S'))],
            'payment_method': [encode(payment_method)],
            'payment_status': [encode(payment_status)]}
FROM p
