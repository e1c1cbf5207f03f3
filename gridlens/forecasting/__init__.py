"""Feature engineering, per-zone models and model maintenance for production and load forecasting."""
