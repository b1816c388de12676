"""freshlake: a PySpark batch and streaming analytics library for a grocery-delivery
business.

Raw order, line-item, delivery and customer feeds land as CSV and JSON files. They are
ingested into append-only *bronze* tables with lineage, cleaned into keyed *silver*
tables (deduplicated, typed, contact details hashed, money as exact decimals) that are
kept current by keyed upserts, and summarised into *gold* reports through both the
DataFrame API and Spark SQL.

Every operator is a function of DataFrames or Columns built from Spark's own
expressions, so Catalyst plans and optimises the whole job.
"""

__version__ = "0.1.0"
