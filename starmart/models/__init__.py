"""Models trained on listening data: recommendations, forecasts, propensities, segments, embeddings and anomalies."""
