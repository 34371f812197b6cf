"""Pure transformations shared by batch and streaming jobs, with one module per record type."""
