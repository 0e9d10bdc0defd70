"""Storage layer: scratch space, tables with atomic commits, and streaming sinks."""
