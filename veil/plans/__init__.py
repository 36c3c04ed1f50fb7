"""Join and partitioning helpers that keep plans shuffle-lean and skew-safe."""
