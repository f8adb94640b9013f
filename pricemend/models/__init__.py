"""Settings, training, scoring and inspection for the two boosted-tree model tiers."""
