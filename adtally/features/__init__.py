"""Transformations that compute per-device features from impressions."""
