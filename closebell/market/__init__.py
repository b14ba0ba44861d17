"""Market data model: transforms raw feeds into rates, listings, profiles, quotes and prices."""
