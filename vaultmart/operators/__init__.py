"""Generic DataFrame operators the retail jobs are composed of."""

from vaultmart.operators.dedup import latest_per_key
from vaultmart.operators.history import (
    change_points,
    new_rows,
    point_in_time_join,
    scd2_step,
    upsert,
)
from vaultmart.operators.ranking import grouped_rank, ntile_from_position, prefix_sums
from vaultmart.operators.sequence import sequence_metrics

__all__ = [
    "latest_per_key",
    "change_points",
    "new_rows",
    "upsert",
    "scd2_step",
    "point_in_time_join",
    "prefix_sums",
    "grouped_rank",
    "ntile_from_position",
    "sequence_metrics",
]
