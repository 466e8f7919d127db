"""obslake: Spark jobs for location-based weather observations.

Collect nested provider replies, flatten and check them, land them on a
message topic, stream the topic into a checkpointed table, and answer
questions about the table with DataFrame operators, Spark SQL, or English
through a translator the caller supplies.
"""

from obslake.schema import TABLE_COLUMNS, TABLE_SCHEMA, PLACE

__all__ = ["TABLE_COLUMNS", "TABLE_SCHEMA", "PLACE"]
