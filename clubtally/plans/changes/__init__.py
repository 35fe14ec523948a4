"""Change data capture: merging post-snapshot change logs and deriving history from them."""
