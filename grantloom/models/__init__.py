"""Models that suggest classifications which would otherwise be entered manually."""
