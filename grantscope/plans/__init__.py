"""Jobs over a table folder: `job(spark, folder) -> DataFrame`, and the batch job."""
