"""End-to-end jobs: the status log, the membership maps, the price index and the heat index."""
