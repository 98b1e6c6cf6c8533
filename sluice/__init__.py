"""sluice: batch and streaming ingestion and replication jobs on Spark.

The library moves data from message topics, databases and change logs into
analytical tables.  Every operator is a plain function over DataFrames built
from Spark's own expressions, so the same code serves a bounded batch read and
a Structured Streaming query.

Subpackages
-----------
functions   column expressions: payload text, CSV and JSON fields, strict
            number and time parsing, print-line rendering
sources     readers: message topics, warehouse tables, JDBC range scans, CSV files
operators   DataFrame transforms: payload decoders with reject routing,
            change-log operators, message de-duplication, schema binding, limits
sinks       writers: warehouse tables, JDBC tables, print (line) tables
streaming   checkpointed stream runners and per-batch idempotent writers
plans       end-to-end jobs composed from the pieces above
"""

__version__ = "0.1.0"
