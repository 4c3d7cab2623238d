-- Booking messages parsed without stripping headers; bad input gives NULL fields.
WITH m AS (
  SELECT "partition", "offset", decode(value) AS t FROM flight_messages
  WHERE topic = 'flight-bookings'
), v AS (
  SELECT "partition", "offset", CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM m
)
SELECT "partition", "offset",
       json_extract_string(j, '$.booking_id') AS booking_id,
       json_extract_string(j, '$.customer_id') AS customer_id,
       json_extract_string(j, '$.flight_id') AS flight_id,
       try_strptime(json_extract_string(j, '$.booking_time'), '%Y-%m-%d %H:%M:%S') AS booking_time,
       json_extract_string(j, '$.origin') AS origin,
       json_extract_string(j, '$.destination') AS destination,
       CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(j, '$.price') AS FLOAT) END AS price
FROM v
