"""Scalability tests that check what each job broadcasts, shuffles and sorts."""
