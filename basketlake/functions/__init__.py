"""Column-to-column expression helpers that avoid row-at-a-time Python UDFs."""
