"""txnflow: incremental analytics over transaction files, on Spark.

Transaction files arrive in inboxes, are landed as CSV objects, validated and
aggregated per sender (mean, sample standard deviation, sum and count of the
amount), with the statistics available per batch and cumulatively. Ledgers and
an activity log, kept as ordinary tables, record what happened to each file so
that reruns neither lose nor double rows.

Sub-packages:

* ``functions`` - column expressions (CSV record parsing, moment states,
  log lines, batch numbering, path rules).
* ``sources`` - readers for landing records, ledgers, logs, results, inboxes.
* ``sinks`` - writers for results, ledgers, logs and landed CSV objects.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans`` - whole jobs over a folder of tables, one function per report.
* ``streaming`` - Structured Streaming forms of landing and processing.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
