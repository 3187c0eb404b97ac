"""MLlib training, tuning, scoring and the persisted preparation stages."""
