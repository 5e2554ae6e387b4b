"""Whole jobs (refreshes, exports, merges) and the helpers they share."""
