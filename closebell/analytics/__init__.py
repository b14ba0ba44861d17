"""Analytics on the cleaned market datasets, implemented as DataFrame transformations."""
