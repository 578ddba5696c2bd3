"""DataFrame operators: filters, aggregates, windows, ranking, time series, statistics, graphs, geometry, warehouse builders."""
