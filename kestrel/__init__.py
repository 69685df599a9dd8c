"""kestrel: ratings, text, graph and tabular analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   – declared-schema table readers, text-file readers, the raw rating-line parser.
* ``functions`` – column expressions (tokenisers, name cleaning, unit conversion, keyed hashing).
* ``operators`` – table-level operators from DataFrame to DataFrame.
* ``plans``     – end-to-end jobs over a folder of tables, one per published query.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
