"""pricelens: hospital price-transparency analytics on Apache Spark.

Landed standard-charge files (tall CSV, wide CSV, JSON and JSON lines) are turned
into one table of payer-negotiated rates with data-quality flags and lineage,
joined to Medicare inpatient benchmarks, and analysed with DataFrame jobs.
"""

EXTRACTOR_VERSION = "0.1.0"
PIPELINE_VERSION = "0.1.0"
CANONICAL_SCHEMA_VERSION = "1"
