"""DataFrame-to-DataFrame transformations. They do not read from sources or write to sinks."""
