"""Column-level helpers shared by batch and streaming jobs."""

from tidelake.functions.decode import decode_messages, is_undecodable
from tidelake.functions.derive import derive_log_post_fields
from tidelake.functions.encode import encode_event
from tidelake.functions.money import amount_cents_sum, rounded_amount
from tidelake.functions.windows import (duration_micros, split_window, utc_date, window_end,
                                       window_start)

__all__ = [
    "amount_cents_sum", "decode_messages", "derive_log_post_fields",
    "duration_micros", "encode_event", "is_undecodable", "rounded_amount", "split_window",
    "utc_date", "window_end", "window_start",
]
