"""clicklake: clickstream analytics on Spark.

Raw JSON event logs and event streams become a nested, date-partitioned
message table; messages become a flat, deduplicated fact table; the facts
feed click-through and A/B experiment reports, a serving table and per-user
category profiles.  Every job is a DataFrame-to-DataFrame function built from
Spark SQL built-ins, so batch and streaming share the same transforms and
Catalyst plans the physical work.
"""

__all__ = ["schemas"]
