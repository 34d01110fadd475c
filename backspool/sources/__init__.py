"""Storage I/O: explicit schemas, scratch space and incrementally updated tables."""
