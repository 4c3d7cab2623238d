"""Column -> Column helpers, all built-in Spark expressions."""

from quaystone.functions.calendar import (calendar_columns, calendar_date, day_of,
                                          month_name, month_name_of_number, month_of,
                                          weekday_name, year_of)
from quaystone.functions.misc import (change_color, change_label, haversine_distance,
                                      surrogate_key)
from quaystone.functions.numeric import (equal_width_bucket, line_revenue, safe_add,
                                         safe_divide, safe_subtract, text_to_int)
from quaystone.functions.text import (ends_with_word, nullify_empty, slugify, state_code,
                                      url_host, url_parameter, url_path)
from quaystone.functions.time import (TEXT_TIME, TEXT_TIME_MICROS, format_time,
                                      parse_date_any, parse_time)

__all__ = [
    "calendar_columns", "calendar_date", "day_of", "month_name", "month_name_of_number",
    "month_of", "weekday_name", "year_of", "change_color", "change_label",
    "haversine_distance", "surrogate_key", "equal_width_bucket", "line_revenue",
    "safe_add", "safe_divide", "safe_subtract", "text_to_int", "ends_with_word",
    "nullify_empty", "slugify", "state_code", "url_host", "url_parameter", "url_path",
    "TEXT_TIME", "TEXT_TIME_MICROS", "format_time", "parse_date_any", "parse_time",
]
