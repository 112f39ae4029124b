"""vaultmart: a retail order warehouse built as Spark DataFrame jobs.

Raw JSON feeds are typed and deduplicated into staging tables, loaded into
Data Vault hubs, links and satellites and a type-2 customer snapshot, and
published as a star schema plus a wide order table with lifetime value, RFM
segments, ranks, rolling revenue and month-over-month growth.  Declarative
quality rules run between layers and failed rules land in a quarantine table.
Pipe-delimited warehouse extracts load into typed tables with a reject list.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
