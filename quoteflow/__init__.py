"""quoteflow: market-quote analytics on Spark.

Batch reports over daily quote files, windowed means over JSON quote
messages, incremental export of landed files with lineage, and a linear
price model that is trained, evaluated and applied to requests, all as
DataFrame, Structured Streaming and MLlib operations.

Sub-packages:

* ``sources``   -- readers for CSV landings, Parquet tables, file streams and topics
* ``sinks``     -- report writers, topic publishers and the routed export sink
* ``functions`` -- column-level steps: payload decoding, JSON parsing, event time, coercion
* ``operators`` -- DataFrame -> DataFrame steps: cleaning, ranking, windows, splits
* ``model``     -- the linear close-on-volume model: fit, evaluate, save, score
* ``streaming`` -- long-running and restartable Structured Streaming jobs
* ``plans``     -- end-to-end jobs over stored tables, one function per report
"""

__version__ = "0.1.0"
