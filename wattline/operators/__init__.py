"""DataFrame-to-DataFrame operators: statistics, gaps, series, devices, checks, reports."""
