"""Summary reports for maintainers of the data, models and map."""
