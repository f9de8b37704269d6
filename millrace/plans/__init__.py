"""Ready-made jobs.  Each job takes ``(spark, data_dir)`` (plus optional output
locations) and returns a lazy DataFrame; the domain modules also expose the
``DataFrame -> DataFrame`` steps the jobs are built from."""
