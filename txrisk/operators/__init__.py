"""DataFrame -> DataFrame operators: windows, aggregates, joins, preparation,
scaling, model application and metrics."""
