"""One StructType per entity, as records arrive and as tables store them.

``*_RECORD`` schemas describe records as they land (times still text);
the others are the typed forms the jobs produce.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, F, TS, D, B = (T.StringType(), T.IntegerType(), T.LongType(), T.FloatType(),
                        T.TimestampType(), T.DateType(), T.BinaryType())

# Retail sale and inventory events.
SALE_RECORD = _schema(("transaction_id", S), ("product_id", S), ("timestamp", S),
                      ("quantity", I), ("unit_price", I), ("store_id", S))
SALE = _schema(("transaction_id", S), ("product_id", S), ("timestamp", TS),
               ("quantity", I), ("unit_price", I), ("store_id", S))
STOCK_MOVE_RECORD = _schema(("inventory_id", S), ("product_id", S), ("timestamp", S),
                            ("quantity_change", I), ("store_id", S))
STOCK_MOVE = _schema(("inventory_id", S), ("product_id", S), ("timestamp", TS),
                     ("quantity_change", I), ("store_id", S))

# Retail dimensions.
PRODUCT = _schema(("product_id", S), ("name", S), ("category", S), ("base_price", L),
                  ("supplier_id", S))
STORE = _schema(("store_id", S), ("location", S), ("size", L), ("manager", S))

# Joined sales view.
SALES_VIEW = _schema(("transaction_id", S), ("quantity", I), ("unit_price", I),
                     ("timestamp", TS), ("name", S), ("category", S), ("location", S),
                     ("size", L), ("manager", S))

# Flights.
BOOKING_RECORD = _schema(("booking_id", S), ("customer_id", S), ("flight_id", S),
                         ("booking_time", S), ("origin", S), ("destination", S),
                         ("price", F))
BOOKING = _schema(("booking_id", S), ("customer_id", S), ("flight_id", S),
                  ("booking_time", TS), ("origin", S), ("destination", S), ("price", F))
PAYMENT_RECORD = _schema(("payment_id", S), ("booking_id", S), ("payment_time", S),
                         ("payment_method", S), ("payment_status", S))
PAYMENT = _schema(("payment_id", S), ("booking_id", S), ("payment_time", TS),
                  ("payment_method", S), ("payment_status", S))

# Product change feed: the mutable source table and its message record.
PRODUCT_CHANGE = _schema(("id", I), ("name", S), ("category", S),
                         ("price", T.DecimalType(5, 2)), ("last_update", TS))
PRODUCT_CHANGE_MESSAGE = _schema(("id", I), ("last_update", S), ("name", S),
                                 ("category", S), ("price", F))
CURSOR = _schema(("last_read_timestamp", TS))

# Clinical files.
CLINICAL_LINE = _schema(("file_name", S), ("line_no", I), ("line", S))
CLINICAL_RECORD = _schema(("patient_id", S), ("hospital_id", S), ("diagnosis_code", S),
                          ("disease", S), ("diagnosis_date", S), ("treatment", S),
                          ("doctor", S))
PATIENT = _schema(("file_name", S), ("line_no", I), ("patient_id", S), ("hospital_id", S),
                  ("diagnosis_code", S), ("disease", S), ("diagnosis_date", D),
                  ("treatment", S), ("doctor", S))
DIAGNOSIS_CODE = _schema(("diagnosis_code", S), ("disease", S), ("treatment", S),
                         ("doctor", S))

# Messages in transit.
KEYED_MESSAGE = _schema(("key", B), ("value", B), ("topic", S), ("partition", I),
                        ("offset", L), ("timestamp", TS))
PUBLISHED_MESSAGE = _schema(("key", B), ("value", B), ("topic", S))
ENVELOPE = _schema(("key", B), ("data", B), ("event_timestamp", TS),
                   ("attributes", T.MapType(S, T.ArrayType(B, True), True)))
