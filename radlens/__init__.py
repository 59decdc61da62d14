"""radlens: imaging-department analytics as composable Spark DataFrame jobs.

The package is organised by role:

* ``radlens.sources``   declared schemas, typed loaders, ingest with quarantine
* ``radlens.functions`` column expressions (dates, modality codes, turnaround, XML)
* ``radlens.operators`` lazy ``DataFrame -> DataFrame`` building blocks
* ``radlens.sinks``     run audit log, published summaries, partitioned archives
* ``radlens.streaming`` Structured Streaming versions of the incremental jobs
* ``radlens.plans``     end-to-end jobs taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
