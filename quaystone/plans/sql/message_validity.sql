-- Whether each flight message, header removed, meets its topic's contract.
WITH m AS (
  SELECT topic, "partition", "offset",
         CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
              THEN decode(unhex(substr(hex(value), 11))) ELSE decode(value) END AS t
  FROM flight_messages
), o AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM m
)
SELECT topic, "partition", "offset",
       coalesce(CASE
         WHEN j IS NULL THEN false
         WHEN topic = 'flight-bookings' THEN
           list_has_all(['booking_id', 'customer_id', 'flight_id', 'booking_time', 'origin',
                         'destination', 'price'], json_keys(j))
           AND coalesce(json_type(j, '$.booking_id'), 'VARCHAR') = 'VARCHAR'
           AND coalesce(json_type(j, '$.customer_id'), 'VARCHAR') = 'VARCHAR'
           AND coalesce(json_type(j, '$.flight_id'), 'VARCHAR') = 'VARCHAR'
           AND coalesce(json_type(j, '$.booking_time'), 'VARCHAR') = 'VARCHAR'
           AND coalesce(json_type(j, '$.origin'), 'VARCHAR') = 'VARCHAR'
           AND coalesce(json_type(j, '$.destination'), 'VARCHAR') = 'VARCHAR'
           AND coalesce(json_type(j, '$.price'), 'DOUBLE') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         WHEN topic = 'flight-payments' THEN
           list_has_all(['payment_id', 'booking_id', 'payment_time', 'payment_method',
                         'payment_status'], json_keys(j))
           AND coalesce(json_type(j, '$.payment_id'), 'VARCHAR') = 'VARCHAR'
           AND coalesce(json_type(j, '$.booking_id'), 'VARCHAR') = 'VARCHAR'
           AND coalesce(json_type(j, '$.payment_time'), 'VARCHAR') = 'VARCHAR'
           AND coalesce(json_type(j, '$.payment_method'), 'VARCHAR') = 'VARCHAR'
           AND coalesce(json_type(j, '$.payment_status'), 'VARCHAR') = 'VARCHAR'
         ELSE false END, false) AS valid
FROM o
