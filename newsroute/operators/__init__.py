"""DataFrame to DataFrame steps from which the jobs in ``plans`` are built."""
