"""Model fitting, persistence and recursive forecasting."""
