"""``DataFrame -> DataFrame`` transformations. Those that need no shuffle support both batch and streaming input."""
