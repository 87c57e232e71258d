"""Models trained on the store's data: rating prediction, recommendations, and genre and match suggestions."""
