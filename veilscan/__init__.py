"""veilscan: find personal data in warehouse tables and keep catalog tags in step.

Every step is a DataFrame operator built on Spark's public API:

* ``sources``    catalog listings, table reads, metadata-search exports, tag sinks
* ``functions``  built-in detection rules, check digits, user rules
* ``operators``  cells, sampling, detection, labelling, verdicts, tagging, profiles
* ``plans``      end-to-end jobs: scan a table or database, sync tags
* ``streaming``  Structured Streaming versions of the scan and tag jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
