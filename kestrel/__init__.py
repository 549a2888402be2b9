"""kestrel: Spark jobs for short messages, labelled text and sensor readings.

The package is a set of DataFrame-to-DataFrame functions:

* ``sources``   - declared schemas and readers for raw lines, nested tables and streams
* ``functions`` - column expressions (tokenising, hashing, band predicates, number checks)
* ``operators`` - the jobs' building blocks (trends, readings, ordering, clustering, classification)
* ``sinks``     - writers for text reports, quarantine tables and scored rows
* ``streaming`` - Structured Streaming pipelines over the message feed
* ``plans``     - end-to-end jobs that read a folder of tables and return a result
"""

__all__ = ["session"]
