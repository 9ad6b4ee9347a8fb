"""Named jobs. Each takes ``(spark, data_dir)``, reads the input tables it needs from the folder and
returns one result DataFrame without collecting it."""
