"""Output sinks: layer folders, incrementally updated tables and the warehouse."""
