"""tallyframe: sales-order and student-score analytics as Spark DataFrame jobs.

The package is organised the way a Spark job is read:

* ``tallyframe.functions``  column expressions (order value, lenient date
  reading, tag splitting, report formatting) that stay inside whole-stage
  codegen;
* ``tallyframe.operators``  DataFrame-to-DataFrame building blocks: checked
  broadcast joins, strict lookups, best-row-per-key, top-n, rule counts and
  the hooks that run caller-supplied Python functions;
* ``tallyframe.sources``    table loading, landed CSV line parsing, text and
  JDBC sources and sinks, and versioned table writes;
* ``tallyframe.plans``      the ready-made jobs, each a function of
  ``(spark, data_dir)`` built from the pieces above;
* ``tallyframe.streaming``  Structured Streaming versions of the running
  summaries, de-duplication and file ingestion.
"""

__version__ = "0.1.0"
