"""Machine learning models for risk, valuation, classification, segmentation and forecasting."""
