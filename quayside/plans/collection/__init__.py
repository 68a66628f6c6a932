"""Transform the crawl log into the price collector's CSV files."""
