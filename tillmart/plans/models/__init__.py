"""Sales models: customer clustering, return risk, rating prediction, revenue forecasting and discount impact."""
