"""adpulse: user-behaviour and ad-attribution analytics on Spark.

The package turns raw broker topics (behaviour lines, ad clicks, logins and
sensor readings) into trending-item rankings, capped click stores, new-user
attributions, routed sensor streams, audience id sets and rule results.
Every job is a DataFrame plan, so the same code runs over a replayed table
or, through ``adpulse.streaming``, over a live stream.

Layout:

* ``functions`` - column expressions (strict number parsing, blank tests,
  local-time formatting).
* ``sources`` - message tables, broker streams, text replays, JDBC tables.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans`` - whole jobs: ``(spark, folder) -> DataFrame`` over the input tables.
* ``streaming`` - the Structured Streaming versions of the jobs.
* ``sinks`` - keyed stores, topic archives, console and JDBC writers.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
