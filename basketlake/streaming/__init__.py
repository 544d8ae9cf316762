"""Streaming queries that update tables incrementally.

Late data is never dropped: it updates the affected results, so tables converge to the same state
regardless of arrival order, batch size or restarts. Each function starts and returns a query whose
checkpoint and state are stored together in one ``work_dir`` on shared storage.
"""
