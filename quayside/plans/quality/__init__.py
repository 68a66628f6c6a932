"""Data tests and quality reports. They report invalid rows but never remove them."""
