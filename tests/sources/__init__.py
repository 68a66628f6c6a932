"""Reader and writer tests, using round trips and comparisons with the standard library."""
