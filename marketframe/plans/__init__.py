"""End-to-end plans: universes and rankings, loads and table maintenance."""
