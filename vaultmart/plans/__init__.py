"""The retail models: staging, vault, snapshot, marts, wide table, quality suites and daily runs."""
