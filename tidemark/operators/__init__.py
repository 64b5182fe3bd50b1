"""DataFrame operators: scans, windows, rankings, joins, lateness, timers, placement, user functions."""
