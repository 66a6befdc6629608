"""paperlake: scholarly-publication metadata analytics on Spark.

Landed JSON lines of work metadata are turned into a keyed work table
(bronze), validated into silver works and a quarantine, and summarised into
monthly, publisher, citation and topic tables behind a suite of data checks.

Subpackages:

- ``functions``: column expressions (JSON access, text cleaning, dates).
- ``sources``: readers and writers (landed lines, archives, the warehouse,
  the topic dictionary, the report file).
- ``operators``: DataFrame-to-DataFrame transforms (normalisation,
  selection, upsert and state, models, analytics, report, checks).
- ``plans``: end-to-end jobs (ingest, build, full load) and ready-made
  jobs over a folder of the standard input tables.
- ``streaming``: continuous ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
