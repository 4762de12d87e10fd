"""End-to-end plans: the rule export and the observation export."""
