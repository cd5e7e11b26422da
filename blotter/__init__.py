"""Spark jobs that turn incident reports into features, arrest models and scores."""
