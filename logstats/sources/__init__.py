"""Sources and sinks: Parquet log tables, plain-text log folders and key,value report folders."""
