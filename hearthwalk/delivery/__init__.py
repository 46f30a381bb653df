"""Ordered, rate-limited payload delivery to the site, with a receipt for each payload."""
