"""Loading data into tables: full, partitioned, incremental and typed loads, merges and surrogate keys."""
