"""Jobs that turn a raw document corpus into training data: score, deduplicate, mix, pack, store and search it."""
