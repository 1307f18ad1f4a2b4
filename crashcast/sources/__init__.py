"""Reading and writing tables: the warehouse, the raw feed, forecasts and models."""
