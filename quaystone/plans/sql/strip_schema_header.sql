-- Schema id and payload of every flight message.
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
            THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS schema_id,
       CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
            THEN unhex(substr(hex(value), 11)) ELSE value END AS payload
FROM flight_messages
