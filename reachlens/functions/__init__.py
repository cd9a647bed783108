"""Column expressions: pure functions from Spark columns to Spark columns.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from reachlens.functions.codes import (
    CRM_STATUS,
    DELIVERY_STATUS,
    SENDING_TYPE,
    decode,
    decode_crm_status,
    decode_delivery_status,
    decode_sending_type,
    status_priority,
)
from reachlens.functions.ids import malformed_request_ids, transaction_id_list
from reachlens.functions.numbers import click_rate_percent, integral_or_null, parse_content_id
from reachlens.functions.text import strip_final_suffix, strip_unicode_space, truncate_text
from reachlens.functions.time import (
    age_bucket,
    effective_send_time,
    local_time,
    month_diff,
    time_of_day,
)

__all__ = [
    "CRM_STATUS",
    "DELIVERY_STATUS",
    "SENDING_TYPE",
    "age_bucket",
    "click_rate_percent",
    "decode",
    "decode_crm_status",
    "decode_delivery_status",
    "decode_sending_type",
    "effective_send_time",
    "integral_or_null",
    "local_time",
    "malformed_request_ids",
    "month_diff",
    "parse_content_id",
    "status_priority",
    "strip_final_suffix",
    "strip_unicode_space",
    "time_of_day",
    "transaction_id_list",
    "truncate_text",
]
