"""markwell: notebook grading and its data work, expressed as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared-schema readers, file scans, catalog writes and notebook parsing
* ``functions`` - reusable column expressions (text normalisation, exact ids, normal CDF)
* ``operators`` - DataFrame -> DataFrame building blocks (usage analytics, ranking,
  enrichment, statistics, ML, rubric grading, judge evaluation, curation)
* ``plans``     - the named jobs: read the tables under a folder and return a result
* ``streaming`` - Structured Streaming versions of the running aggregates
"""

__version__ = "0.1.0"
