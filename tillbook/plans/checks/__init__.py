"""Row count and amount reconciliation, and feed monitoring."""
