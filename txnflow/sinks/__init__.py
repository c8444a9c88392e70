"""Writers of results, ledger and log partitions and landed CSV objects."""
