"""Fleet analytics: drive inventory, placement, usage and replacements."""
