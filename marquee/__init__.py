"""marquee: film-catalogue and live-event analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared table schemas, CSV/text/collection readers and writers.
* ``functions`` -- reusable column expressions (text cleaning, number parsing)
  and the one per-row helper that runs on executors (the HTML parser).
* ``operators`` -- DataFrame-to-DataFrame building blocks: cleaning, document
  repair, event reports, integrity rules, admission, graph search, page fields.
* ``plans``     -- the runnable jobs: each takes a SparkSession and the folder
  holding the input tables, writes what the job must persist and returns the
  result DataFrame.
* ``streaming`` -- the admission and request-rate jobs run over a stream.
"""

__version__ = "0.1.0"
