"""Models trained on listening events: recommendations, propensities, segments and forecasts."""
