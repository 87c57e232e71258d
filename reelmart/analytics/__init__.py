"""Read-only reports and statistics over movies, genres and ratings."""
