"""The analyses. Each module holds DataFrame-level functions plus one job per analysis that
takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per source."""
