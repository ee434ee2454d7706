"""surgewatch: rate-based alerting on event tables and streams, built on Spark.

A rule says "N events from this group of event sources within D milliseconds", with a
ladder of further (N, D) levels. The library finds when each rule first trips, follows the
burst up the ladder, and keeps a ledger of open episodes that suppresses repeat alerts.
The same detection runs over history with the DataFrame API and live with Structured
Streaming.

Layout:

* ``sources``   readers: JSON lines, binary message payloads, rule and control documents,
                parquet and JDBC rule stores.
* ``functions`` column expressions shared by the operators (time, panes, payload checks).
* ``operators`` DataFrame -> DataFrame building blocks (rules, enrichment, detection,
                watermarks and lateness, episodes, reports).
* ``sinks``     writers for alerts, control changes and the episode ledger.
* ``plans``     end-to-end batch jobs composed from the operators.
* ``streaming`` Structured Streaming jobs: ingest and the live detector.
"""

__version__ = "0.1.0"
