"""End-to-end jobs. Each takes ``(spark, source_dir, **parameters)``, reads the
tables it needs from ``source_dir`` and returns a DataFrame; jobs that publish
tables write them below the session's shared checkpoint folder unless an
output folder is given."""
