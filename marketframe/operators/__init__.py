"""DataFrame-to-DataFrame operators: filters, joins, aggregates, windows, fits and resampling."""
