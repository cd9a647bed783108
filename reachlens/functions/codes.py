"""Code-to-label decoding.

Maps are literal ``MapType`` expressions evaluated per row, so one unknown or
null code never changes how other rows decode.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Campaign sending type codes.
SENDING_TYPE = {1: "schedule", 0: "instant"}

# Delivery log status codes.
DELIVERY_STATUS = {1: "Sent", 2: "Delivered", 3: "Rejected", 4: "Seen"}

# Physician CRM status codes.
CRM_STATUS = {
    0: "New / Pending",
    1: "Assigned",
    2: "in-Progress",
    3: "Onboarded",
    4: "Approved",
    5: "Disapproved",
}

# Rank of a decoded delivery status when one event per message is kept:
# a seen message beats a delivered one, and a rejection ranks below a send.
STATUS_PRIORITY = {"Seen": 4, "Delivered": 3, "Sent": 2, "Rejected": 1}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def decode(col: Column | str, mapping: dict, default: Column | None = None) -> Column:
    """Look ``col`` up in ``mapping``; fall back to ``default`` (null when absent)."""
    looked_up = F.try_element_at(_map(mapping), _c(col))
    return looked_up if default is None else F.coalesce(looked_up, default)


def decode_sending_type(col: Column | str = "campaign_sending_type") -> Column:
    """1 'schedule', 0 'instant', anything else including null 'unknown'."""
    return decode(col, SENDING_TYPE, F.lit("unknown"))


def decode_delivery_status(col: Column | str = "status") -> Column:
    """Status label; unknown codes become their decimal digits, null stays null."""
    c = _c(col)
    return decode(c, DELIVERY_STATUS, c.cast("string"))


def decode_crm_status(col: Column | str = "crmstatus") -> Column:
    """CRM label; unknown codes become their decimal digits, null stays null."""
    c = _c(col)
    return decode(c, CRM_STATUS, c.cast("string"))


def status_priority(label: Column | str = "status") -> Column:
    """Rank of a decoded status label; anything else ranks 0."""
    return decode(label, STATUS_PRIORITY, F.lit(0))
