"""Where data comes from and goes to: fixed-schema table readers, bundle and log files on storage,
archive expansion, partitioned Parquet writers, CSV reports and a JDBC writer and reader."""
