"""Reports on the arrival history, implemented as DataFrame transformations."""
