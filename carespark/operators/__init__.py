"""DataFrame operators. Each takes and returns DataFrames and adds no action of its own,
except where a fitted statistic or a model must reach the driver."""
