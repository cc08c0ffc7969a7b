"""Writers for per-collection files and incrementally updated tables."""
