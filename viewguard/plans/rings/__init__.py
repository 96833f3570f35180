"""Detection of coordinated IP addresses through shared devices and co-viewed items."""
