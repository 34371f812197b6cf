"""Models trained on the cluster from table data."""
