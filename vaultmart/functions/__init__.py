"""Column expressions shared by the jobs: hashes, JSON typing, exact rounding, calendar, labels."""

from vaultmart.functions.calendar import BatchCalendar, calendar_parts
from vaultmart.functions.hashing import hash_diff, hash_key, link_hash_key
from vaultmart.functions.json_fields import FieldSpec, extract_fields
from vaultmart.functions.labels import order_value_tier, product_performance_tier, rfm_segment
from vaultmart.functions.numeric import exact_ratio_pct, round_half_up_ratio

__all__ = [
    "BatchCalendar",
    "calendar_parts",
    "hash_key",
    "link_hash_key",
    "hash_diff",
    "FieldSpec",
    "extract_fields",
    "rfm_segment",
    "order_value_tier",
    "product_performance_tier",
    "exact_ratio_pct",
    "round_half_up_ratio",
]
