"""The subaward feed, its baseline and the review queues for new records."""
