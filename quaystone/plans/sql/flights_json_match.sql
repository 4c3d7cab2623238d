-- Every booking message matched with every payment message made within the hour.
WITH m AS (
  SELECT topic,
         CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
              THEN decode(unhex(substr(hex(value), 11))) ELSE decode(value) END AS t
  FROM flight_messages
), v AS (
  SELECT topic, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM m
), b AS (
  SELECT json_extract_string(j, '$.booking_id') AS booking_id,
         json_extract_string(j, '$.customer_id') AS customer_id,
         json_extract_string(j, '$.flight_id') AS flight_id,
         try_strptime(json_extract_string(j, '$.booking_time'), '%Y-%m-%d %H:%M:%S') AS booking_time,
         json_extract_string(j, '$.origin') AS origin,
         json_extract_string(j, '$.destination') AS destination,
         CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(j, '$.price') AS FLOAT) END AS price
  FROM v WHERE topic = 'flight-bookings'
), p AS (
  SELECT json_extract_string(j, '$.payment_id') AS payment_id,
         json_extract_string(j, '$.booking_id') AS booking_id,
         try_strptime(json_extract_string(j, '$.payment_time'), '%Y-%m-%d %H:%M:%S') AS payment_time,
         json_extract_string(j, '$.payment_method') AS payment_method,
         json_extract_string(j, '$.payment_status') AS payment_status
  FROM v WHERE topic = 'flight-payments'
)
SELECT b.booking_id, b.customer_id, b.flight_id, b.booking_time, b.origin, b.destination, b.price,
       p.payment_id, p.payment_time, p.payment_method, p.payment_status
FROM b JOIN p ON b.booking_id = p.booking_id AND p.payment_time >= b.booking_time
             AND p.payment_time <= b.booking_time + INTERVAL 1 HOUR
