"""Named jobs job(spark, data_dir) -> DataFrame over a folder of trade tables."""
