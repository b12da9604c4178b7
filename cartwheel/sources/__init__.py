"""Raw table schemas, readers, CSV loading and table sinks."""
