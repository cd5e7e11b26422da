"""Binary classifiers, hyperparameter tuning and the model registry."""
