"""Shop price analytics: products, reference prices and price movements."""
