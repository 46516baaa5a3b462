"""quotewise: Spark jobs for cryptocurrency price snapshots and portfolios.

The library turns stored JSON feed pages into typed, append-only snapshot
tables, screens assets (price thresholds, sharp drops, ranges, watchlists),
reports portfolio allocation and value, and computes market statistics over
the stored history. Every job is a lazy DataFrame plan built from Spark's
own operators, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans the shuffles.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
