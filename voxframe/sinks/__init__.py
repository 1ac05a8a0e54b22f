"""Writers: packet tables, result files, recordings, event logs and deliveries."""
