"""Customer features: sequence columns per order line, aggregated as of a cutoff date."""
