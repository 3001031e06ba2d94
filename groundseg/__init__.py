"""groundseg: a PySpark engine for satellite telemetry.

It ingests keyed JSON telemetry messages (batch or Structured Streaming) into
day-partitioned tables, publishes tables back out as messages, frames and
decodes CCSDS space packets, adds ground-track and orbit-zone columns, and
audits a fleet's history for lost packets, illegal state changes and power or
thermal anomalies.  Everything is built from DataFrame and SQL expressions so
that Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
