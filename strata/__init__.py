"""strata: rule-driven layering of landed shop data on Apache Spark.

Landed files become raw tables (batch loads and Structured Streaming ingest),
raw tables become typed tables from a table of column rules, missing values
are filled from lookups or reproducible draws, and typed tables are enriched
from a table of join rules.  Every step is a DataFrame transformation, so
Spark plans, partitions and distributes the work.
"""

__version__ = "0.1.0"
