"""Data sources and sinks: input tables, retailer specs, data lakes, the price store and dated exports."""
