"""postlens: Spark-native enrichment and reporting over forum post dumps.

The library reads raw post tables and CSV export feeds, prepares a
programming-language dimension from scraped comparison tables, and
computes per-status, per-tag and per-author reports. Every operator is a
plain function from DataFrame to DataFrame (or Column to Column), so jobs
compose with ``DataFrame.transform`` and Catalyst plans the whole job.
"""

from postlens.schema import FLAGS, MEASURES, POSTS_COLUMNS

__all__ = ["FLAGS", "MEASURES", "POSTS_COLUMNS"]
