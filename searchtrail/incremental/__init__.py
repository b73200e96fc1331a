"""Incremental table updates from numbered deliveries, avoiding full rebuilds."""
