"""Customs declaration valuation on Spark: raw sources to Bronze, Silver and Gold."""
